"""Recomputation of the app's six denormalized counters from their child tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.comparison import StringComparison
from nightkeep.functions.dates import timestamp_ntz_literal
from nightkeep.functions.flags import is_not_deleted
from nightkeep.operators.combiners import distinct
from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.operators.updates import KeyedUpdate, update_from


@dataclass(frozen=True)
class CounterSpec:
    """Defines ``parent.column`` as the distinct count of ``counted`` in a key's child rows.

    Only non-deleted child rows count. If ``needs_live_parent`` is set, the counter is 0 unless
    the key also has a non-deleted parent row.
    """

    parent: str
    key: str
    column: str
    child: str
    foreign_key: str
    counted: str
    needs_live_parent: bool = True

    @property
    def name(self) -> str:
        return f"{self.parent}.{self.column}"


POSTS = CounterSpec("users", "uid", "activity_num", "activity", "uid", "id")
FOLLOWING = CounterSpec(
    "users", "uid", "following_num", "follow", "uid", "following_uid", False
)
FOLLOWERS = CounterSpec(
    "users", "uid", "follower_num", "follow", "following_uid", "uid", False
)
LIKES = CounterSpec("activity", "id", "like_cnt", "activity_like", "activity_id", "id")
REPLIES = CounterSpec("activity", "id", "reply_cnt", "reply", "activity_id", "id")
ARTICLE_LIKERS = CounterSpec(
    "app_content", "id", "like_cnt", "content_like", "content_id", "uid"
)

COUNTERS_BY_TABLE = {
    "users": (POSTS, FOLLOWING, FOLLOWERS),
    "activity": (LIKES, REPLIES),
    "app_content": (ARTICLE_LIKERS,),
}

ChildTables = Mapping[CounterSpec, DataFrame]


def get_child_tables(
    counters: Iterable[CounterSpec], tables: Mapping[str, DataFrame]
) -> ChildTables:
    """Map the counters of one parent table to their child tables."""
    return {counter: tables[counter.child] for counter in counters}


def get_parent_key(counters: Iterable[CounterSpec]) -> str:
    """Return the parent key column shared by these counters."""
    (key,) = {counter.key for counter in counters}
    return key


def tally(children: ChildTables) -> DataFrame:
    """Count non-deleted children per key, with one column per counter. Supports streaming input.

    Deduplicating by key *and* value spreads a hot key across all tasks, so the final aggregation
    only has to merge their partial counts.
    """
    counts = (
        _count(slot).alias(counter.column) for slot, counter in enumerate(children)
    )
    return _distinct_children(children).groupBy(get_parent_key(children)).agg(*counts)


def compute_expected_counts(parent: DataFrame, children: ChildTables) -> DataFrame:
    """Count as in ``tally``, but use 0 where a required parent row is deleted or missing."""
    if not any(counter.needs_live_parent for counter in children):
        return tally(children)
    key = get_parent_key(children)
    active_parents = parent.filter(is_not_deleted()).select(
        key, F.lit(True).alias("parent_is_live")
    )
    counts = (
        _zero_unless_parent_active(counter, _count(slot)).alias(counter.column)
        for slot, counter in enumerate(children)
    )
    counts_df = (
        union_by_name(_distinct_children(children), active_parents)
        .groupBy(key)
        .agg(*counts)
    )
    return counts_df.filter(
        " OR ".join(f"{counter.column} > 0" for counter in children)
    )


def counts_per_parent(
    parent: DataFrame, child_counts: DataFrame, counters: Sequence[CounterSpec]
) -> DataFrame:
    """Return the expected counts for each non-null parent key, given the output of ``tally``."""
    key = get_parent_key(counters)
    parents = parent.select(
        key, F.coalesce(is_not_deleted(), F.lit(False)).alias("parent_is_live")
    )
    counts = (
        _zero_unless_parent_active(counter, F.zeroifnull(F.max(counter.column))).alias(
            counter.column
        )
        for counter in counters
    )
    return (
        union_by_name(parents.dropna(subset=key), child_counts)
        .groupBy(key)
        .agg(*counts, F.count("parent_is_live").alias("parent_rows"))
        .filter("parent_rows > 0")
        .drop("parent_rows")
    )


def counter_update(
    parent: DataFrame,
    children: ChildTables,
    comparison: StringComparison = StringComparison.EXACT,
) -> KeyedUpdate:
    """Build an update that sets counters to their expected values, or 0 for keys with no children."""
    aliases = {counter.column: f"_true_{counter.column}" for counter in children}
    children = {
        counter: comparison.with_plain_flags(child)
        for counter, child in children.items()
    }
    return KeyedUpdate(
        compute_expected_counts(
            comparison.with_plain_flags(parent), children
        ).withColumnsRenamed(aliases),
        {column: F.zeroifnull(alias) for column, alias in aliases.items()},
    )


def recount(
    parent: DataFrame,
    children: ChildTables,
    comparison: StringComparison = StringComparison.EXACT,
) -> DataFrame:
    """Return ``parent`` with the given counters recomputed on every row."""
    return update_from(
        parent, get_parent_key(children), counter_update(parent, children, comparison)
    )


def find_changed_keys(children: ChildTables, since: datetime) -> DataFrame:
    """Return keys with a child inserted or deleted at or after ``since``, flagged per counter."""
    is_recent = (F.col("reg_dt") >= timestamp_ntz_literal(since)) | (
        F.col("del_dt") >= timestamp_ntz_literal(since)
    )
    flagged_keys = (
        child.filter(is_recent)
        .select(c.foreign_key, F.lit(True))
        .toDF(c.key, c.column)
        .dropna()
        for c, child in children.items()
    )
    flags = (F.bool_or(counter.column).alias(counter.column) for counter in children)
    return union_by_name(*flagged_keys).groupBy(get_parent_key(children)).agg(*flags)


def touched_counts(
    parent: DataFrame, children: ChildTables, changed_keys: DataFrame
) -> DataFrame:
    """Replace each flag from ``find_changed_keys`` with a recount over the full child history."""
    key = get_parent_key(children)
    affected = {}
    for counter, child in children.items():
        keys = changed_keys.filter(counter.column).select(
            F.col(key).alias(counter.foreign_key)
        )
        affected[counter] = lookup(child, keys, counter.foreign_key, "left_semi")
    source, assignments = counter_update(
        lookup(parent, changed_keys.select(key), key, "left_semi"), affected
    )
    counts = (
        F.when(F.col(column), value).alias(column)
        for column, value in assignments.items()
    )
    return changed_keys.join(source, key, "left").select(key, *counts)


def merge_counts(parent: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Merge the non-null values in ``counts`` into ``parent``, leaving other counters unchanged."""
    aliases = {column: f"_true_{column}" for column in counts.columns if column != key}
    assignments = {
        column: F.coalesce(alias, column) for column, alias in aliases.items()
    }
    return update_from(
        parent, key, KeyedUpdate(counts.withColumnsRenamed(aliases), assignments)
    )


def unpivot_counters(parent: DataFrame, counters: Sequence[CounterSpec]) -> DataFrame:
    """Return one row per parent row and counter, with its deletion flag and stored value."""
    counter_structs = (
        F.struct(
            F.lit(counter.name).alias("counter_name"),
            F.col(counter.key).alias("parent_id"),
            "del_yn",
            F.col(counter.column).alias("counter_value"),
        )
        for counter in counters
    )
    return parent.select(F.inline(F.array(*counter_structs)))


def drift(parent: DataFrame, children: ChildTables) -> DataFrame:
    """Return one row per parent row and counter where the stored and expected values differ."""
    key = get_parent_key(children)
    stored = parent.withColumns(
        {f"_stored_{c.column}": F.col(c.column) for c in children}
    )
    counter_structs = (
        F.struct(
            F.lit(counter.name).alias("counter_name"),
            F.col(key).alias("parent_id"),
            F.col(f"_stored_{counter.column}").alias("stored_value"),
            F.col(counter.column).alias("true_value"),
        )
        for counter in children
    )
    return (
        recount(stored, children)
        .select(F.inline(F.array(*counter_structs)))
        .filter("stored_value IS DISTINCT FROM true_value")
        .withColumn("drift", F.try_subtract("stored_value", "true_value"))
    )


def compute_corrections(parent: DataFrame, children: ChildTables) -> DataFrame:
    """Return the expected counts for each non-null key with an incorrect stored counter."""
    key = get_parent_key(children)
    columns = [counter.column for counter in children]
    stored = parent.dropna(subset=key).withColumn("_stored", F.struct(*columns))
    mismatched = recount(stored, children).filter(
        F.struct(*columns) != F.col("_stored")
    )
    return mismatched.select(key, *columns).distinct()


def _distinct_children(children: ChildTables) -> DataFrame:
    """Return the parent key and counter index (``slot``) once for each distinct counted value.

    The two follow counters use the same edges in opposite directions, so the edges are shuffled
    only once.
    """
    key = get_parent_key(children)
    slots = {counter: slot for slot, counter in enumerate(children)}
    both_directions = FOLLOWING in children and FOLLOWERS in children
    pairs = (
        child.filter(is_not_deleted())
        .selectExpr(
            f"{c.foreign_key} AS {key}",
            f"{slots[c]} AS slot",
            f"{c.counted} AS counted",
        )
        .filter(f"{key} IS NOT NULL AND counted IS NOT NULL")
        for c, child in children.items()
        if not (both_directions and c == FOLLOWERS)
    )
    distinct_pairs = distinct(union_by_name(*pairs))
    if not both_directions:
        return distinct_pairs.drop("counted")
    reverse_slot = f"if(slot = {slots[FOLLOWING]}, {slots[FOLLOWERS]}, NULL)"
    endpoints = distinct_pairs.selectExpr(
        f"stack(2, {key}, slot, counted, {reverse_slot}) AS ({key}, slot)"
    )
    return endpoints.filter("slot IS NOT NULL")


def _count(slot: int) -> Column:
    return F.count_if(F.col("slot") == slot)


def _zero_unless_parent_active(counter: CounterSpec, count: Column) -> Column:
    if not counter.needs_live_parent:
        return count
    return F.when(F.bool_or("parent_is_live"), count).otherwise(0)
