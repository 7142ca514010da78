"""Tests for the physical plans that Spark would generate for large tables."""

import re
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from nightkeep import schemas
from nightkeep.cli import JOBS
from nightkeep.operators import (
    catalog,
    counters,
    feed,
    follows,
    recoding,
    streaks,
    suggestions,
)
from nightkeep.operators.ranking import top_per_key
from nightkeep.operators.updates import update_from
from nightkeep.sources.scratch import ScratchSpace, temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from tests.support import parse_ts, session_settings

AS_OF = date(2024, 1, 16)
RUN_TS = parse_ts("2024-01-16 02:30")
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}

UPDATES = {
    "reset": lambda t: streaks.reset_streaks(t["users"], t["activity"], AS_OF),
    "rebuild": lambda t: streaks.rebuild_streaks(t["users"], t["activity"], AS_OF),
    "recount": lambda t: counters.recount(
        t["activity"], {counters.LIKES: t["activity_like"]}
    ),
    "touched_counts": lambda t: counters.touched_counts(
        t["activity"],
        {counters.REPLIES: t["reply"]},
        counters.find_changed_keys(
            {counters.REPLIES: t["reply"]}, parse_ts("2024-01-15")
        ),
    ),
    "reset_and_recount": lambda t: update_from(
        t["users"],
        "uid",
        counters.counter_update(t["users"], {counters.FOLLOWING: t["follow"]}),
        streaks.build_streak_reset_update(t["users"], t["activity"], AS_OF),
    ),
    "sync": lambda t: catalog.sync_goods(t["goods"], t["feed_products"], RUN_TS),
    "upsert": lambda t: catalog.upsert_goods(t["goods"], t["feed_products"], RUN_TS),
    "edges": lambda t: follows.build_edges(t["users"], t["follow"]),
}
REPORTS = """
    approx_active_users approx_author_reach approx_counter_quantiles approx_hot_keys
    author_engagement catalog_price_drift change_report counter_drift daily_lapses expiring_goods
    feed_changes feed_field_quality feed_run_health feed_status flag_audit
    follower_history lapsed_users live_follow_counts lookalike_codes
    missing_goods new_goods orphan_audit preview_catalog_sync push_load_and_lapses relist_candidates
    repeated_activity_likes repeated_key_audit retention_cohorts scan_tables streak_runs
    top_activities_by_day
""".split()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Warehouse(spark, small_dir).read_many(*schemas.TABLES)


def get_query_plan(df, run=False) -> str:
    plan = df._jdf.queryExecution().executedPlan()
    if run:
        plan.execute().count()
    return plan.toString()


def create_skewed_df(spark, name):
    """Create a DataFrame with a third of its rows on one key and poorly compressible values."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).otherwise(row_id)
    values = {
        "del_yn": F.lit("N"),
        "reg_dt": F.when(row_id % 2 == 0, "2024-01-15 12:00").otherwise(
            "2024-01-10 12:00"
        ),
        "mod_dt": F.lit(None),
        "del_dt": F.lit(None),
        "following_uid": row_id + 1,
        "id": key if name == "activity" else F.xxhash64(row_id),
        **dict.fromkeys(("uid", "activity_id", "goods_code", "goodsCode"), key),
    }
    columns = [
        values.get(f.name, F.xxhash64(row_id, F.lit(f.name)))
        .try_cast(f.dataType)
        .alias(f.name)
        for f in schemas.TABLES[name]
    ]
    return spark.range(30_000, numPartitions=6).select(columns)


@pytest.mark.parametrize("name", [*UPDATES, *REPORTS])
def test_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, small_dir, tables, name
):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(
            UPDATES[name](tables) if name in UPDATES else JOBS[name](spark, small_dir)
        )
    # Allow the exact JSON parsing UDF: it only receives responses that Spark may have misparsed.
    plan = re.sub(r"ArrowEvalPython \[read_exactly\(CASE WHEN", "", plan)
    assert not re.search("Broadcast|Cartesian|Python|Pandas|InArrow", plan)


def test_name_matching_avoids_broadcasts_cross_joins_and_python_udfs(
    spark, tables, monkeypatch
):
    plans, original_save = [], ScratchSpace.save
    monkeypatch.setattr(
        ScratchSpace,
        "save",
        lambda self, df: plans.append(get_query_plan(df)) or original_save(self, df),
    )
    unmatched_df = recoding.get_unmatched_names(
        tables["goods"], tables["feed_products"]
    )
    with session_settings(spark, NO_BROADCAST_CONF), temporary_scratch(
        spark, "trial"
    ) as scratch:
        plans.append(
            get_query_plan(
                recoding.match_recoded(unmatched_df, Fraction(3, 5), scratch)
            )
        )
    assert "Join" in "".join(plans)
    assert not re.search("Broadcast|Cartesian|Python|Pandas|InArrow", "".join(plans))


def test_suggestions_avoid_broadcasts_cross_joins_and_python_udfs(spark, tables):
    edges_df = follows.build_edges(tables["users"], tables["follow"])
    with session_settings(spark, NO_BROADCAST_CONF), temporary_scratch(
        spark, "trial"
    ) as scratch:
        plan = get_query_plan(
            suggestions.suggest_follows(scratch.save(edges_df), 5, 0, scratch)
        )
    assert not re.search("Broadcast|Cartesian|Python|Pandas|InArrow", plan)


def test_members_are_not_broadcast_regardless_of_compressed_size(tables):
    assert "Broadcast" not in get_query_plan(UPDATES["edges"](tables), run=True)


def test_recommender_does_not_broadcast_users_likes_or_ranks(
    spark, messy_dir, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_count = df_class.count
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: plans.append(get_query_plan(df)) or original_count(df),
    )
    JOBS["recommend_content"](spark, messy_dir)
    joins = re.findall(r"(\w+Join) .*\b(?:uid|content_id|rank)#", "".join(plans))
    assert set(joins) == {"SortMergeJoin"}


@pytest.mark.parametrize("name", UPDATES)
def test_aqe_splits_skewed_join_partitions(spark, name):
    table_names = (
        "users",
        "activity",
        "activity_like",
        "reply",
        "follow",
        "goods",
        "feed_products",
    )
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_SKEW_THRESHOLDS):
        result_df = UPDATES[name](
            {table: create_skewed_df(spark, table) for table in table_names}
        )
        assert "skew=true" in get_query_plan(result_df, run=True)


def test_reset_pushes_down_date_filter_and_prunes_columns(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(UPDATES["reset"](tables))
    assert (
        "GreaterThanOrEqual(reg_dt,2024-01-15T00:00), LessThan(reg_dt,2024-01-16T00:00)"
        in plan
    )
    assert "ReadSchema: struct<uid:bigint,reg_dt:timestamp_ntz>" in plan


def test_recount_pushes_down_soft_delete_filter_and_prunes_columns(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = re.findall(
            "FileScan.*activity_like.*", get_query_plan(UPDATES["recount"](tables))
        )
    assert "EqualTo(del_yn,N)" in scan
    assert "ReadSchema: struct<id:bigint,activity_id:bigint,del_yn:string>" in scan


def test_responses_are_parsed_in_single_plan_node(tables):
    for operator in (feed.load_feed, feed.with_status, feed.field_quality):
        plan = get_query_plan(operator(tables["feed_responses"]))
        assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_top_per_key_applies_partial_limit_before_shuffle(tables):
    plan = get_query_plan(top_per_key(tables["activity"], "uid", ["id"], top=3))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
