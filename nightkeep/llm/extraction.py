"""Extract the main text of web pages by removing content repeated across a host's pages.

The pages of a host are concatenated, and a suffix array finds the long substrings that distinct
pages share (see ``repeats``). Words covered by these substrings are boilerplate; unique runs are
kept. Adverts and reader comments are unique too, so the remaining text is then checked against the
page's markup (see ``html_blocks``).

Large hosts are sharded, which does not change the result: per-shard page counts are summed by host
and phrase. Most phrases are unique, so the counts are first aggregated by a short prefix of the
phrase hash, which greatly reduces shuffle size. A prefix's count is an upper bound on the count of
each phrase with that prefix, so there are no false negatives. Phrases whose prefix meets the page
threshold are then aggregated by their full hash.
"""

from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightkeep.llm.batches import Columns, map_slices
from nightkeep.llm.corpus import text_or_empty
from nightkeep.llm.html_blocks import Zone, extract_blocks
from nightkeep.llm.repeats import HASH_BITS, TokenStream, hash_prefix
from nightkeep.llm.tallies import KeyCounts
from nightkeep.llm.url_filter import extract_host
from nightkeep.operators.joins import lookup
from nightkeep.sources.scratch import materialize

SHARD_BYTES = 4 << 20
REPEATED, TEMPLATE = 1, 2
# A shard's page counts for one hash range, plus the total page count of its host.
PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "host": "string",
        "part": "int64",
        "shard": "int64",
        "n_pages": "int64",
        "tally": "binary",
    }
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying a phrase of ``phrase_tokens`` tokens as boilerplate.

    A phrase must appear on at least ``min_pages`` pages of its host, regardless of host size, or on
    both pages of a two-page host. Set ``page_share`` to also require a minimum fraction of pages,
    which keeps rarer repeats. Quotations and syndicated passages are valid article content, so
    where markup identifies the article, a phrase is removed only if it is part of the host's
    template: on at least ``template_pages`` pages and ``template_share`` of all pages.
    """

    phrase_tokens: int = 8
    min_pages: int = 3
    page_share: float = 0.0
    template_pages: int = 8
    template_share: float = 0.75

    def __post_init__(self) -> None:
        if (
            self.phrase_tokens < 1
            or self.min_pages < 2
            or not 0 <= self.page_share <= 1
        ):
            raise ValueError(
                f"a phrase needs a token, two pages and a share in [0, 1]: {self}"
            )


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_repeated_words`` for each input row.

    Blocks are separated by a blank line. HTML that is null, empty or has no main text yields an
    empty string. A page whose entire text is repeated is a duplicate rather than boilerplate, so
    its text is kept. Pages without a host are classified by markup alone. Null ids and duplicate
    rows pass through, and other columns are ignored.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        extract_host("url").alias("host"),
        text_or_empty("html").alias("html"),
    )
    sharded_hosts = materialize(_find_hosts_to_shard(pages, shard_bytes), "hosts")
    # All three passes reuse this shuffle, so each page is parsed only once.
    shards = (
        lookup(_parse_pages(pages), sharded_hosts, "host")
        .fillna(1, "n_shards")
        .withColumn("shard", F.pmod(F.xxhash64("page_id", "url"), "n_shards"))
        .repartition("host", "shard")
        .groupBy("host", "shard")
    )

    def build_token_stream(shard: pa.Table) -> TokenStream:
        return TokenStream(shard["blocks"].combine_chunks(), config.phrase_tokens)

    def count_prefixes(shard: pa.Table) -> pa.Table:
        if not _first_value(shard, "host") or _first_value(shard, "n_shards") == 1:
            return _partition_counts(shard, KeyCounts.total([]), HASH_BITS)
        bits = _first_value(shard, "prefix_bits")
        phrases, page_counts = build_token_stream(shard).phrase_counts()
        return _partition_counts(
            shard, KeyCounts.of(hash_prefix(phrases, bits), page_counts), bits
        )

    def count_phrases(shard: pa.Table, prefixes: pa.Table) -> pa.Table:
        if not len(prefixes):
            return _partition_counts(shard, KeyCounts.total([]), HASH_BITS)
        stream = build_token_stream(shard)
        phrases = stream.phrases_under(
            _merge_partial_counts(prefixes).keys, _first_value(shard, "prefix_bits")
        )
        return _partition_counts(
            shard, KeyCounts(phrases, stream.pages_with(phrases)), HASH_BITS
        )

    def remove_boilerplate(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        stream = build_token_stream(shard)
        if _first_value(shard, "host") and _first_value(shard, "n_shards") == 1:
            phrases = stream.repeated_phrases(2)
            page_counts = stream.pages_with(phrases)
        else:
            phrases, page_counts = _merge_partial_counts(repeats)
        phrase_levels = _boilerplate_levels(
            page_counts, _first_value(shard, "n_pages") or len(shard), config
        )
        block_levels = stream.coverage(phrases, phrase_levels)
        texts, n_repeated = [], []
        for blocks, zones in zip(
            shard["blocks"].to_pylist(), shard["zones"].to_pylist()
        ):
            page = list(zip(blocks, zones, islice(block_levels, len(blocks))))
            texts.append(_build_main_text(page, config.phrase_tokens))
            n_repeated.append(sum(np.count_nonzero(levels) for _, _, levels in page))
        result = shard.select(["page_id", "url"])
        result = result.append_column("text", pa.array(texts, pa.string()))
        return result.append_column(
            "n_repeated_words", pa.array(n_repeated, pa.int64())
        )

    counts_schema = from_arrow_schema(PARTIAL_COUNTS_SCHEMA)
    prefixes = _aggregate_host_counts(
        shards.applyInArrow(count_prefixes, counts_schema), config
    )
    phrase_counts = shards.cogroup(prefixes).applyInArrow(count_phrases, counts_schema)
    return shards.cogroup(_aggregate_host_counts(phrase_counts, config)).applyInArrow(
        remove_boilerplate,
        "page_id long, url string, text string, n_repeated_words long",
    )


def _find_hosts_to_shard(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the hosts that need more than one shard."""
    n_bytes = F.sum(F.octet_length("html") + 1)
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("n_pages"),
        F.least(F.ceil(n_bytes / shard_bytes), F.count("*")).alias("n_shards"),
        # Size the prefix space to the host's byte count so that prefix collisions are rare.
        F.ceil(F.log2(n_bytes)).alias("prefix_bits"),
    )
    return hosts.where("n_shards > 1")


def _parse_pages(pages: DataFrame) -> DataFrame:
    def parse_batch(batch: pa.RecordBatch) -> Columns:
        parsed = [extract_blocks(html) for html in batch["html"].to_pylist()]
        return {
            "blocks": [[text for text, _ in page] for page in parsed],
            "zones": [bytes(zone for _, zone in page) for page in parsed],
        }

    schema = "page_id long, url string, host string, blocks array<string>, zones binary"
    return map_slices(pages, parse_batch, schema)


def _first_value(group: pa.Table, column: str) -> str | int | None:
    return group[column][0].as_py()


def _partition_counts(shard: pa.Table, counts: KeyCounts, key_bits: int) -> pa.Table:
    """Split a shard's counts into ``n_shards`` key ranges to keep each aggregation shard-sized."""
    metadata = {
        column: _first_value(shard, column) for column in ("host", "shard", "n_pages")
    }
    parts = counts.split(_first_value(shard, "n_shards"), key_bits)
    rows = [
        metadata | {"part": part_id, "tally": part.pack()} for part_id, part in parts
    ]
    return pa.Table.from_pylist(rows, PARTIAL_COUNTS_SCHEMA)


def _merge_partial_counts(partials: pa.Table) -> KeyCounts:
    return KeyCounts.total(
        [KeyCounts.unpack(packed) for packed in partials["tally"].to_pylist()]
    )


def _aggregate_host_counts(
    partial_counts: DataFrame, config: BoilerplateConfig
) -> GroupedData:
    """Sum counts by host and return, per shard, the totals of its keys that meet the threshold."""

    def sum_and_filter(partials: pa.Table) -> pa.Table:
        shard_counts = [
            KeyCounts.unpack(packed) for packed in partials["tally"].to_pylist()
        ]
        total = KeyCounts.total(shard_counts)
        is_repeated = (
            _boilerplate_levels(total.counts, _first_value(partials, "n_pages"), config)
            > 0
        )
        key_indices = (
            np.searchsorted(total.keys, counts.keys) for counts in shard_counts
        )
        repeats = (total.take(index[is_repeated[index]]) for index in key_indices)
        packed = pa.array(
            [counts.pack() if len(counts.keys) else None for counts in repeats],
            pa.binary(),
        )
        return (
            partials.select(["host", "shard"])
            .append_column("tally", packed)
            .drop_null()
        )

    schema = "host string, shard long, tally binary"
    return (
        partial_counts.groupBy("host", "part")
        .applyInArrow(sum_and_filter, schema)
        .groupBy("host", "shard")
    )


def _boilerplate_levels(
    page_counts: np.ndarray, n_pages: int, config: BoilerplateConfig
) -> np.ndarray:
    """Classify phrases by page count as ``TEMPLATE``, ``REPEATED`` or 0 (not boilerplate)."""
    share = page_counts / n_pages
    meets_min_pages = page_counts >= min(config.min_pages, max(n_pages, 2))
    is_repeated = meets_min_pages & (share >= config.page_share)
    is_template = (page_counts >= config.template_pages) & (
        share >= config.template_share
    )
    return (is_repeated * np.where(is_template, TEMPLATE, REPEATED)).astype(np.int8)


def _build_main_text(page: list[tuple[str, int, np.ndarray]], min_run: int) -> str:
    """Join the best zone's non-boilerplate text, relaxing the filter if nothing remains."""
    best_zone = max([Zone.UNMARKED, *(zone for _, zone, _ in page)])
    blocks = [(text, levels) for text, zone, levels in page if zone == best_zone]
    for threshold in (
        (REPEATED, TEMPLATE) if best_zone == Zone.UNMARKED else (TEMPLATE,)
    ):
        stripped = (
            _strip_boilerplate(text, levels >= threshold, min_run)
            for text, levels in blocks
        )
        if main_text := "\n\n".join(filter(None, stripped)):
            return main_text
    return "\n\n".join(text for text, _ in blocks)


def _strip_boilerplate(text: str, is_covered: np.ndarray, min_run: int) -> str:
    """Remove runs of at least ``min_run`` boilerplate words from a block.

    Shorter runs are the edge of a phrase in an adjacent block and are kept. Return an empty string
    if the block is mostly boilerplate and has no unique run of at least ``min_run`` words.
    """
    n_covered = np.count_nonzero(is_covered)
    if not n_covered:
        return text
    words = iter(text.split(" "))
    runs = [
        (covered, [next(words) for _ in run])
        for covered, run in groupby(is_covered.tolist())
    ]
    has_unique_text = any(len(run) >= min_run for covered, run in runs if not covered)
    if 2 * n_covered > len(is_covered) and not has_unique_text:
        return ""
    return " ".join(
        " ".join(run) for covered, run in runs if not covered or len(run) < min_run
    )
