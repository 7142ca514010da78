"""Allow or block pages by URL.

Site rules and standalone glob patterns are compiled into one automaton (see ``globs``) that scans
each canonical URL (host plus path) once. There is no shuffle, so hot hosts do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.llm.batches import Columns, map_slices
from nightkeep.llm.corpus import ascii_lower, text_or_empty
from nightkeep.llm.globs import GlobAutomaton, escape

ALLOW = "allow"
BLOCK = "block"

# Hostnames that suggest gambling, adult content, pharmacy spam or tracking, and non-prose paths.
DEFAULT_BLOCKED_GLOBS = (
    "*casino*.**",
    "*-bets.**",
    "adult-*.**",
    "*.adult-*.**",
    "*-pills.**",
    "ads-*.**",
    "*.ads-*.**",
    "**/wp-login.php",
    "**/*.exe",
    "**/*.zip",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] != "/"
        ):
            raise ValueError(f"not a verdict, a host and a path from '/': {self}")

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        """The glob patterns for the host itself and for its subdomains."""
        host_glob = f"{escape(self.host.encode().lower().decode() + self.path)}**"
        return host_glob, f"*.{host_glob}"


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 1))


def path_of(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    blocked_globs: Sequence[str] = DEFAULT_BLOCKED_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and matched ``glob``.

    The longest matching site rule takes precedence, with ties broken by input order. If none
    matches, ``rule`` is null, and the URL is blocked if it matches ``blocked_globs`` and otherwise
    gets ``default``. A URL that is null or lacks ``://`` has an empty host and path. Null ids and
    duplicate rows are preserved, and other columns are ignored.
    """
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    cases = [
        (glob, rule.name, rule.verdict) for rule in longest_first for glob in rule.globs
    ]
    cases += [(glob, None, BLOCK) for glob in blocked_globs]
    automaton = GlobAutomaton([glob for glob, _, _ in cases])
    outcomes = dict(
        zip(("glob", "rule", "verdict"), zip((None, None, default), *cases))
    )

    def match_globs(batch: pa.RecordBatch) -> Columns:
        indices = automaton.first_match(batch["canonical"].to_pylist()) + 1
        return {
            name: pa.array(values, pa.string()).take(indices)
            for name, values in outcomes.items()
        }

    urls = pages.select(
        F.col("page_id").cast("long"),
        extract_host("url").alias("host"),
        path_of("url").alias("path"),
    )
    schema = "page_id long, host string, path string, rule string, verdict string, glob string"
    return map_slices(
        urls.withColumn("canonical", F.concat("host", "path")), match_globs, schema
    )
