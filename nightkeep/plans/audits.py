"""Data quality checks to run before or after the nightly batch. None of them modifies a table."""

from pyspark.sql import DataFrame, SparkSession

from nightkeep import schemas
from nightkeep.operators import audits, sketches
from nightkeep.operators.joins import union_by_name
from nightkeep.sizing import read_sized_tables
from nightkeep.sources.scratch import ScratchSpace
from nightkeep.sources.warehouse import Warehouse

STORED_COUNTERS = {
    "users": ("continue_num", "activity_num", "following_num", "follower_num"),
    "activity": ("like_cnt", "reply_cnt"),
    "app_content": ("like_cnt",),
}
GROUPING_KEYS = {
    "activity": ("uid",),
    "activity_like": ("activity_id", "uid"),
    "reply": ("activity_id",),
    "follow": ("following_uid",),
    "content_like": ("content_id",),
}


def scan_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows and nulls for every schema column; fail on a missing column or type mismatch."""
    tables = Warehouse(spark, data_dir, output_dir).read_many(*schemas.TABLES)
    return union_by_name(
        *(
            audits.audit_nulls(name, tables[name], schema.names)
            for name, schema in schemas.TABLES.items()
        )
    )


def orphan_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count non-deleted child rows whose parent is missing or deleted.

    These orphans cause counters to differ from raw row counts.
    """
    table_names = {
        name for child, _, parent in audits.FOREIGN_KEYS for name in (child, parent)
    }
    return audits.audit_foreign_keys(
        Warehouse(spark, data_dir, output_dir).read_many(*table_names)
    )


def repeated_key_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null, duplicate and conflicting values of each table's candidate key."""
    tables = read_sized_tables(
        Warehouse(spark, data_dir, output_dir), *audits.CANDIDATE_KEYS
    )
    report = union_by_name(
        *(
            audits.audit_key_uniqueness(name, tables[name], key)
            for name, key in audits.CANDIDATE_KEYS.items()
        )
    )
    return ScratchSpace(spark, "repeated-keys").adopt(report)


def flag_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each flag's values, marking those a case-insensitive collation would treat as 'N'."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return audits.audit_flag_values(warehouse.read_many(*audits.FLAG_COLUMNS))


def approx_counter_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate p50, p90 and p99 of every stored counter to detect drift between nightly runs."""
    tables = Warehouse(spark, data_dir, output_dir).read_many(*STORED_COUNTERS)
    return union_by_name(
        *(
            sketches.estimate_counter_quantiles(
                name, tables[name], columns, percents=(50, 90, 99)
            )
            for name, columns in STORED_COUNTERS.items()
        )
    )


def approx_hot_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.01
) -> DataFrame:
    """Find post, article and account keys with ``share`` or more of a table's non-deleted rows."""
    tables = Warehouse(spark, data_dir, output_dir).read_many(*GROUPING_KEYS)
    return union_by_name(
        *(
            sketches.find_hot_keys(name, tables[name], column, share)
            for name, columns in GROUPING_KEYS.items()
            for column in columns
        )
    )
