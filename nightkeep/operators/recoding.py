"""Match goods missing from the vendor feed to products relisted with a new code and similar name.

This is an exact set-similarity join with prefix filtering (after Xiao et al., 2008). Each name's
trigrams are ordered by ascending frequency within its brand, and every trigram that could be the
first one shared by a pair is used as a blocking key. From that position, the overlap is bounded by
each name's remaining trigram count (``left``), so the frequent trailing trigrams, which would form
large blocks, can be pruned. Blocks that are still oversized are split on the next shared trigram.
"""

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.functions.names import normalize_name, trigrams
from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.sources.scratch import ScratchSpace

# Split a block when it has more than this many pairs per row that the split would produce.
CROWDING = 8
# Names that share a block after this many splits are mostly true matches, so compare them all.
MAX_SPLITS = 3


def get_unmatched_names(goods: DataFrame, feed_products: DataFrame) -> DataFrame:
    """Return ``code``, ``brand`` and normalized ``name`` for codes present in only one input.

    ``is_old`` is true for rows from ``goods``.
    """
    old = goods.select(
        "goods_code", "brand_name", normalize_name("goods_name"), F.lit(True)
    )
    new = feed_products.select(
        "goodsCode", "brandName", normalize_name("goodsName"), F.lit(False)
    )
    combined = old.union(new).toDF("code", "brand", "name", "is_old")
    code_presence = combined.groupBy("code").agg(
        (F.min("is_old") == F.max("is_old")).alias("alone")
    )
    valid_names = combined.filter("brand IS NOT NULL AND length(name) >= 3")
    return lookup(
        valid_names, code_presence.filter("alone"), "code", "left_semi"
    ).distinct()


def match_recoded(
    unmatched: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return same-brand old/new code pairs with name trigram Jaccard similarity >= ``threshold``.

    ``unmatched`` comes from ``get_unmatched_names``. Names are deduplicated before comparison.
    """
    unmatched = scratch.save(unmatched)
    names = (
        unmatched.groupBy("brand", "name")
        .agg(
            F.bool_or("is_old").alias("is_old"), F.expr("bool_or(NOT is_old) AS is_new")
        )
        .withColumns(
            {"name_id": F.xxhash64("brand", "name"), "grams": trigrams("name")}
        )
    )
    grams = scratch.save(_build_ordered_trigrams(names, threshold))
    pairs = union_by_name(
        *_generate_candidate_pairs(grams, threshold, scratch)
    ).distinct()
    for side in ("old", "new"):
        side_names = names.filter(f"is_{side}").selectExpr(
            f"name_id AS {side}_id",
            f"struct(brand, name) AS {side}_name",
            f"grams AS {side}_grams",
        )
        pairs = lookup(pairs, side_names, f"{side}_id", "inner")
    matches = (
        pairs.withColumn("shared", F.size(F.array_intersect("old_grams", "new_grams")))
        .withColumn("either", F.expr("size(old_grams) + size(new_grams) - shared"))
        .filter(F.col("shared") >= _ceil_fraction(F.col("either"), threshold))
        .selectExpr("old_name", "new_name", "shared / either AS similarity")
    )
    for side, predicate in (("old", "is_old"), ("new", "NOT is_old")):
        codes = unmatched.filter(predicate).select(F.struct("brand", "name"), "code")
        matches = matches.join(
            codes.toDF(f"{side}_name", f"{side}_code"), f"{side}_name"
        )
    return matches.groupBy("old_code", "new_code").agg(
        F.max("similarity").alias("similarity")
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` using integer arithmetic."""
    scaled = count.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def _build_ordered_trigrams(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each name into hashed trigrams, ranked by frequency.

    ``left`` counts the remaining trigrams, including the current one. ``slack`` is how many of
    those can go unmatched in a match that starts at this trigram.
    """
    grams = names.select(
        "name_id",
        "is_old",
        "is_new",
        F.size("grams").alias("size"),
        F.explode(F.transform("grams", lambda gram: F.xxhash64("brand", gram))).alias(
            "gram"
        ),
    )
    frequency_window = Window.partitionBy("name_id").orderBy(F.desc("count"), "gram")
    return (
        lookup(grams, grams.groupBy("gram").count(), "gram")
        .withColumn("left", F.row_number().over(frequency_window))
        .withColumn("slack", F.col("left") - _ceil_fraction(F.col("size"), threshold))
        .filter(F.col("slack") >= -MAX_SPLITS)
        .drop("count")
    )


def _generate_candidate_pairs(
    grams: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``old_id``/``new_id`` pairs that together cover every possible match."""
    members = grams.filter("slack >= 0").withColumnRenamed("gram", "block")
    for n_splits in range(MAX_SPLITS + 1):
        n_pairs = F.expr("double(count_if(is_old)) * count_if(is_new)")
        is_oversized = n_pairs > CROWDING * F.sum(F.col("slack") + (n_splits + 1))
        block_flags = members.groupBy("block").agg(is_oversized.alias("is_crowded"))
        oversized_blocks = block_flags.filter("is_crowded")
        if n_splits == MAX_SPLITS or oversized_blocks.isEmpty():
            yield _find_pairs_within_blocks(members, n_splits, threshold)
            return
        flagged = lookup(members, oversized_blocks, "block")
        # Short names can match on the block's trigrams alone and may not share another to split on.
        is_short = _ceil_fraction(F.col("size"), threshold) <= n_splits + 1
        yield _find_pairs_within_blocks(
            flagged.filter(F.isnull("is_crowded") | is_short), n_splits, threshold
        )
        members = scratch.save(
            flagged.filter("is_crowded")
            .selectExpr("name_id", "block", "left AS left_before")
            .join(grams.filter(F.col("slack") >= -(n_splits + 1)), "name_id")
            .filter("left < left_before")
            .withColumn("block", F.xxhash64("block", "gram"))
            .drop("gram", "left_before")
        )


def _find_pairs_within_blocks(
    members: DataFrame, n_splits: int, threshold: Fraction
) -> DataFrame:
    """Join old and new names by block, keeping pairs that can still reach the minimum overlap."""
    old, new = (
        members.filter(f"is_{side}")
        .select("block", "name_id", "size", "left")
        .toDF("block", f"{side}_id", f"{side}_size", f"{side}_left")
        for side in ("old", "new")
    )
    min_overlap = _ceil_fraction(
        F.col("old_size") + F.col("new_size"), threshold / (1 + threshold)
    )
    can_match = F.least("old_left", "new_left") + n_splits >= min_overlap
    return old.join(new, "block").filter(can_match).select("old_id", "new_id")
