"""Point-in-time reports that replay change logs to rebuild the data visible to each nightly run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightkeep import defaults
from nightkeep.operators import change_logs
from nightkeep.sizing import read_sized_tables
from nightkeep.sources.scratch import ScratchSpace
from nightkeep.sources.warehouse import Warehouse


def wrongly_reset_streaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """List the streaks that were reset only because late-arriving posts missed the reset job."""
    tables = Warehouse(spark, data_dir, output_dir).read_many(
        "activity", "activity_log"
    )
    return change_logs.find_incorrect_resets(*tables.values(), as_of)


def activity_counter_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """List the like and reply counters changed by each nightly recount, with their deltas."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    logs = read_sized_tables(
        warehouse, "activity_log", "activity_like_log", "reply_log"
    )
    posts, likes, replies = logs.values()
    history = change_logs.build_counter_history(
        posts, {"like_cnt": likes, "reply_cnt": replies}, as_of
    )
    return ScratchSpace(spark, "counter-history").adopt(history)
