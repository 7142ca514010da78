"""Data quality checks for unconstrained tables: nulls, duplicate keys, orphans and flag values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.flags import is_not_deleted, is_no_variant
from nightkeep.operators.changes import hash_long_texts
from nightkeep.operators.joins import union_by_name

CANDIDATE_KEYS = {
    "users": ("uid",),
    "activity": ("id",),
    "activity_like": ("id",),
    "reply": ("id",),
    "follow": ("uid", "following_uid"),
    "app_content": ("id",),
    "content_like": ("content_id", "uid"),
    "feed_products": ("goodsCode",),
    "goods": ("goods_code",),
}
# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("activity", "uid", "users"),
    ("activity_like", "uid", "users"),
    ("reply", "uid", "users"),
    ("follow", "uid", "users"),
    ("follow", "following_uid", "users"),
    ("content_like", "uid", "users"),
    ("activity_like", "activity_id", "activity"),
    ("reply", "activity_id", "activity"),
    ("content_like", "content_id", "app_content"),
)
FLAG_COLUMNS = {
    "users": ("del_yn",),
    "activity": ("del_yn",),
    "activity_like": ("del_yn",),
    "reply": ("del_yn",),
    "follow": ("del_yn",),
    "app_content": ("del_yn",),
    "content_like": ("del_yn",),
    "goods": ("del_yn", "sale_yn"),
}


def audit_nulls(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each column, computed in a single scan."""
    column_stats = ", ".join(
        f"named_struct('column_name', '{c}', 'n_rows', count(*), 'n_nulls', count(*) - count({c}))"
        for c in columns
    )
    return df.selectExpr(f"array({column_stats}) AS columns").select(
        F.lit(name).alias("table_name"), F.inline("columns")
    )


def audit_key_uniqueness(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null keys, duplicate keys and keys with conflicting rows."""
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in key)
    df = hash_long_texts(df)
    variants = df.groupBy(*(df[index] for index in range(len(df.columns))))
    key_counts = (
        variants.agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .withColumn("has_key", F.expr(has_key))
    )
    return key_counts.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_rows) FILTER (WHERE NOT has_key), 0) AS null_key_rows",
        "count_if(has_key) AS n_keys",
        "count_if(has_key AND n_rows > 1) AS repeated_keys",
        "count_if(has_key AND n_variants > 1) AS conflicting_keys",
        "coalesce(max(n_rows) FILTER (WHERE has_key), 0) AS max_rows_per_key",
    ).select(F.lit(name).alias("table_name"), "*")


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each foreign key's non-deleted rows by parent status: active, deleted or missing.

    Parent and child keys are unioned and grouped by parent key, which avoids joins and fan-out.
    """
    table_names = dict.fromkeys(
        name for child, _, parent in FOREIGN_KEYS for name in (child, parent)
    )
    foreign_key_counts = ", ".join(
        f"named_struct('child_column', '{child}.{column}', 'n_rows', count_if(slot = {index}))"
        for index, (child, column, _) in enumerate(FOREIGN_KEYS)
    )
    key_stats = (
        union_by_name(*(_extract_keys(name, tables[name]) for name in table_names))
        .groupBy("parent", "key")
        .agg(
            F.bool_or("is_live").alias("is_live"),
            F.expr(f"array({foreign_key_counts}) AS counts"),
        )
    )
    # Placeholders ensure that a foreign key with no rows is still reported with zero counts.
    child_columns = F.lit([f"{child}.{column}" for child, column, _ in FOREIGN_KEYS])
    placeholders = key_stats.sparkSession.range(1).select(
        F.explode(child_columns).alias("child_column")
    )
    conditions = {
        "live_rows": "true",
        "null_key": "key IS NULL",
        "unknown_parent": "key IS NOT NULL AND is_live IS NULL",
        "deleted_parent": "key IS NOT NULL AND NOT is_live",
        "live_parent": "key IS NOT NULL AND is_live",
    }
    totals = (
        F.expr(f"coalesce(sum(n_rows) FILTER (WHERE {condition}), 0)").alias(metric)
        for metric, condition in conditions.items()
    )
    child_counts = key_stats.select("key", "is_live", F.inline("counts")).filter(
        "n_rows > 0"
    )
    return (
        union_by_name(child_counts, placeholders).groupBy("child_column").agg(*totals)
    )


def audit_flag_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per value of each flag column, marking non-canonical variants of ``'N'``."""
    flags = (
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS flag_value",
        )
        for table, columns in FLAG_COLUMNS.items()
        for column in columns
    )
    return (
        union_by_name(*flags)
        .groupBy("table_name", "column_name", "flag_value")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("loose_n", is_no_variant(F.col("flag_value")))
    )


def _extract_keys(name: str, df: DataFrame) -> DataFrame:
    """Unpivot the foreign keys of non-deleted rows, plus a parent table's own keys, in one scan."""
    entries = [
        f"'{parent}', {column}, {index}, boolean(NULL)"
        for index, (child, column, parent) in enumerate(FOREIGN_KEYS)
        if child == name
    ]
    if any(parent == name for _, _, parent in FOREIGN_KEYS):
        entries.append(f"'{name}', {CANDIDATE_KEYS[name][0]}, int(NULL), _live")
    else:
        df = df.filter(is_not_deleted())
    stack_expr = (
        f"stack({len(entries)}, {', '.join(entries)}) AS (parent, key, slot, is_live)"
    )
    flagged = df.withColumn("_live", is_not_deleted().eqNullSafe(True))
    return (
        flagged.selectExpr("_live", stack_expr)
        .filter("_live OR slot IS NULL")
        .drop("_live")
    )
