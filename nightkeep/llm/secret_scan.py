"""Detect and redact credentials using a trigram inverted index and only built-in functions.

Each rule's regex is compiled to a Boolean trigram query (see ``trigram_queries``). For each queried
trigram, the index stores the posting list as one bitmap per 64 consecutive document ids, so
frequent trigrams do not become hot keys. Bitwise ANDs and ORs of the postings select each rule's
candidates, and its regex runs only on those. A rule with no required trigrams runs on every text.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.llm.corpus import text_or_empty
from nightkeep.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    required_trigrams,
    trigrams_in,
)
from nightkeep.operators.joins import lookup

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS
MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    The regex must not match the empty string. A match is dropped if its capture ``group`` is
    shorter than ``min_length``. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials that are recognised by their published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-{5}[A-Z ]{6,20}PRIVATE KEY-{5}[A-Za-z0-9+/=\s]*+-{5}[A-Z ]++-{5}",
    ),
    SecretRule("repository_token", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9+/_.=~-]{20,}"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its detected secrets.

    A span is a struct of ``start``, ``rule``, ``end`` and ``kind``. Offsets are zero-based,
    end-exclusive and measured in code points. Spans are sorted by start, then rule index, and spans
    from different rules may overlap. A null or empty text has no spans. Null ids and duplicate rows
    are preserved, and other columns are ignored.
    """
    return _with_spans(documents, rules, F.length).select("row.doc_id", "spans")


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans.

    All rows and columns are preserved. If ``n_chars`` exists, it is recomputed for redacted texts.
    A null text stays null.
    """
    # Use byte offsets: seeking to one takes constant time, even deep into a long text.
    spans_df = _with_spans(documents, rules, F.octet_length)
    masked = _let(
        F.col("spans"),
        lambda spans: F.when(
            F.size(spans) > 0, _mask_spans(F.col("row.text"), spans, mask)
        ),
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if dtype := dict(documents.dtypes).get("n_chars"):
        row = row.withField(
            "n_chars", F.coalesce(F.length("masked").cast(dtype), "row.n_chars")
        )
    return (
        spans_df.select("row", masked.alias("masked"))
        .select(row.alias("row"))
        .select("row.*")
    )


def build_trigram_index(documents: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build postings for the given lowercase trigrams: ``trigram``, ``block`` and id ``bitmap``."""
    texts = documents.select(_slot("doc_id"), F.lower(text_or_empty()).alias("text"))
    matched_trigrams = F.array(
        *(F.when(F.col("text").contains(t), t) for t in sorted(trigrams))
    )
    return (
        texts.select("slot", F.explode(matched_trigrams).alias("trigram"))
        .filter("trigram IS NOT NULL")
        .groupBy("trigram", F.shiftright("slot", BLOCK_BITS).alias("block"))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int(slot & {BLOCK_SIZE - 1})))").alias(
                "bitmap"
            )
        )
    )


def find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each id (``slot``) that satisfies any query, with the matching keys as ``rules``."""
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    rule_bitmaps = [
        F.struct(F.lit(rule_id).alias("rule"), _query_bitmap(query).alias("bitmap"))
        for rule_id, query in queries.items()
    ]

    def get_rule_ids(bit: Column) -> Column:
        return F.filter("answers", lambda entry: F.getbit(entry["bitmap"], bit) == 1)[
            "rule"
        ]

    rules_per_bit = F.transform(
        F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1)), get_rule_ids
    )
    return (
        index.groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.array(*rule_bitmaps).alias("answers"))
        .select("block", F.posexplode(rules_per_bit).alias("bit", "rules"))
        .filter(F.size("rules") > 0)
        .select(
            (F.shiftleft("block", BLOCK_BITS) + F.col("bit")).alias("slot"), "rules"
        )
    )


def _slot(id_col: str) -> Column:
    """Map a document id to its bitmap slot, using 0 for null.

    Rows that share a slot are indexed together, which can add candidates but never drop any.
    """
    return F.zeroifnull(F.col(id_col).cast("long")).alias("slot")


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return F.zeroifnull(F.try_element_at("postings", F.lit(query)))
    bitmaps = map(_query_bitmap, query.terms)
    if isinstance(query, AllOf):
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)


def _with_spans(
    documents: DataFrame,
    rules: Sequence[SecretRule],
    length_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``spans``, measured by ``length_fn``."""
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {
        rule_id: required_trigrams(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    df = documents.select(_slot("doc_id"), F.struct("*").alias("row"))
    if indexed:
        index = build_trigram_index(
            documents, set().union(*map(trigrams_in, indexed.values()))
        )
        df = lookup(df, find_candidates(index, indexed), "slot")
    rule_spans = []
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("rules", rule_id) if rule_id in indexed else F.lit(True)
        )
        rule_spans.append(
            F.when(
                is_candidate,
                _match_rule_spans(F.col("row.text"), rule, rule_id, length_fn),
            )
        )
    spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    return df.select("row", spans.alias("spans"))


def _match_rule_spans(
    text: Column, rule: SecretRule, rule_id: int, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the rule's spans, or null if its regex does not match.

    End offsets are the cumulative sum of the lengths of the matches and the gaps before them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = F.zip_with(
            _prefix_scan(lengths, operator.add),
            matches,
            lambda end, match: F.struct(
                (end - length_fn(match)).alias("start"),
                F.lit(rule_id).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        groups = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        valid_spans = F.zip_with(
            spans,
            groups,
            lambda span, group: F.when(F.length(group) >= rule.min_length, span),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans))

    return _let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def join_gaps(data: Column) -> Column:
        gap_starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
        gap_ends = F.array_append(spans["start"], F.octet_length(data))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(
                start <= end, F.substring(data, start + 1, end - start)
            ),
        )
        return F.array_join(gaps.cast("array<string>"), mask)

    return _let(text.cast("binary"), join_gaps)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative values in log2(n) stride-doubling passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.size(items) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return _let(values, scan)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
