"""Nightly run orchestration: all tables at once, job by job with restarts, or as a dry run."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import asdict
from datetime import date, datetime
from itertools import chain, takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nightkeep import defaults, schemas
from nightkeep.functions.comparison import StringComparison
from nightkeep.operators import catalog, counters, feed, streaks
from nightkeep.operators.changes import TrackedUpdate, compare_tables
from nightkeep.operators.feed import BadFeedPolicy
from nightkeep.operators.joins import union_by_name
from nightkeep.operators.updates import update_from
from nightkeep.plans import steps
from nightkeep.plans.steps import NightlyParams
from nightkeep.sources.folders import Journal
from nightkeep.sources.scratch import create_local_df
from nightkeep.sources.warehouse import Version, Warehouse
from nightkeep.threads import map_concurrently, run_concurrently

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("rows_before", "rows_after", "rows_changed")
COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


class Job(NamedTuple):
    """A nightly job: its target table, staging function, and whether a rejected feed skips it."""

    table: str
    stage: Callable[[Warehouse, NightlyParams], Version]
    needs_feed: bool = False


class NightlyRunInterrupted(Exception):
    """Raised when an attempt is deliberately stopped mid-job, before that job publishes."""


def _make_recount_job(counter_specs: tuple[counters.CounterSpec, ...]) -> Job:
    return Job(
        counter_specs[0].parent,
        lambda warehouse, _: steps.recount(warehouse, *counter_specs),
    )


def _load_guarded_feed(warehouse: Warehouse, night: NightlyParams) -> Version:
    staged_feed = steps.load_feed(warehouse, night.run_id)
    if staged_feed.is_refused_by(night):
        return _stage_skipped_version(warehouse, "feed_products")
    return steps.with_diff_counts(warehouse, staged_feed.products)


COUNTERS_BY_JOB = {
    "recount_activity_likes": (counters.LIKES,),
    "recount_activity_replies": (counters.REPLIES,),
    "recount_content_likes": (counters.ARTICLE_LIKERS,),
    "recount_user_activity": (counters.POSTS,),
    "recount_follows": (counters.FOLLOWING, counters.FOLLOWERS),
}
# The ten nightly jobs, in execution order.
JOBS = {
    "clear_push_fatigue": Job("push_fatigue", lambda w, _: steps.clear_push_fatigue(w)),
    "reset_streaks": Job("users", steps.reset_streaks),
    "load_feed": Job("feed_products", _load_guarded_feed),
    "delist_missing_goods": Job(
        "goods", lambda w, _: steps.delist_missing_goods(w), True
    ),
    "insert_new_goods": Job("goods", steps.insert_new_goods, True),
    **{
        name: _make_recount_job(counter_specs)
        for name, counter_specs in COUNTERS_BY_JOB.items()
    },
}

# Columns updated by the counter and streak jobs. No job reads a column that another updates,
# so all jobs for a table can be applied in one pass.
UPDATED_COLUMNS = {
    "users": {
        "reset_streaks": ("continue_num",),
        "recount_user_activity": ("activity_num",),
        "recount_follows": ("following_num", "follower_num"),
    },
    "activity": {
        "recount_activity_likes": ("like_cnt",),
        "recount_activity_replies": ("reply_cnt",),
    },
    "app_content": {"recount_content_likes": ("like_cnt",)},
}


def run_nightly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    run_ts: datetime = defaults.RUN_TS,
    on_bad_feed: str = BadFeedPolicy.SKIP,
    zone: str | None = None,
    comparison: str = StringComparison.EXACT,
) -> DataFrame:
    """Run all ten jobs on one snapshot, writing each of the six changed tables once.

    Independent tables are written concurrently. If one fails, the others are still published and
    the failures are raised as an ``ExceptionGroup``. Returns the before, after and changed row
    counts for each table.
    """
    night = NightlyParams(
        as_of, run_ts, on_bad_feed, zone=zone, comparison=StringComparison(comparison)
    )
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_many(*schemas.TABLES)

    def stage_table(table: str) -> list[Version]:
        if table == "push_fatigue":
            return [steps.clear_push_fatigue(warehouse)]
        if table == "goods":
            return _stage_catalog(warehouse, night)
        staged = warehouse.stage(
            table, _apply_jobs(table, tables[table], tables, night)
        )
        key = counters.get_parent_key(counters.COUNTERS_BY_TABLE[table])
        updated_columns = chain.from_iterable(UPDATED_COLUMNS[table].values())
        return [steps.with_diff_counts(warehouse, staged, [key, *updated_columns])]

    published, failures = [], {}
    for table, future in map_concurrently(
        spark, stage_table, ("goods", *UPDATED_COLUMNS, "push_fatigue")
    ).items():
        if error := future.exception():
            log.error(
                "the jobs that write %s failed; it stays as it was: %s", table, error
            )
            failures[table] = error
        else:
            published += map(warehouse.publish, future.result())
    if failures:
        raise ExceptionGroup(
            f"the night failed for {', '.join(failures)}", [*failures.values()]
        )
    report = [
        (version.table, *(version.notes[name] for name in COUNT_COLUMNS))
        for version in published
    ]
    return create_local_df(spark, report, f"table_name string, {COUNTS_SCHEMA}")


def run_nightly_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    zone: str | None = None,
) -> DataFrame:
    """Reset streaks and recompute all three user counters in a single write of ``users``."""
    return _run_table_jobs(
        Warehouse(spark, data_dir, output_dir), "users", NightlyParams(as_of, zone=zone)
    )


def run_nightly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the like and reply counters in a single write of ``activity``."""
    return _run_table_jobs(
        Warehouse(spark, data_dir, output_dir), "activity", NightlyParams()
    )


def run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    name: str,
    as_of: date = defaults.AS_OF,
    run_ts: datetime = defaults.RUN_TS,
    on_bad_feed: str = BadFeedPolicy.SKIP,
    zone: str | None = None,
) -> DataFrame:
    """Run one of the ten nightly jobs by name, and return the table that it wrote.

    With the ``skip`` policy, the delist and insert jobs are no-ops if the last feed was bad.
    """
    if name not in JOBS:
        raise ValueError(f"{name!r} is none of the nightly jobs: {', '.join(JOBS)}")
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = JOBS[name]
    night = NightlyParams(as_of, run_ts, on_bad_feed, zone=zone)
    if (
        job.needs_feed
        and night.on_bad_feed == BadFeedPolicy.SKIP
        and _last_feed_was_bad(warehouse)
    ):
        log.error("the last feed was bad, so %s leaves the catalog as it is", name)
        staged = _stage_skipped_version(warehouse, job.table)
    else:
        staged = job.stage(warehouse, night)
    return steps.publish_and_read(warehouse, staged.noting(job=name))


def resume_nightly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    run_ts: datetime = defaults.RUN_TS,
    on_bad_feed: str = BadFeedPolicy.SKIP,
    zone: str | None = None,
    stop_in: str | None = None,
) -> DataFrame:
    """Run the unfinished nightly jobs sequentially, publishing after each one.

    A job counts as finished if and only if a version tagged with its name is published, so job
    state is always consistent with the tables. ``stop_in`` raises ``NightlyRunInterrupted`` after
    that job has staged its rows. Returns one row per job, with the attempt that finished it.
    """
    night = NightlyParams(as_of, run_ts, on_bad_feed, zone=zone)
    warehouse = Warehouse(spark, data_dir, output_dir)
    attempts = Journal(spark, warehouse.path_of(f"_nights/{as_of}"))
    start_record = _get_or_create_start_record(warehouse, attempts, night)
    finished = _get_finished_jobs(warehouse, start_record["versions"], night)
    pending = [name for name in JOBS if name not in finished]
    attempt = attempts.add(start_record) if pending else None
    for name in pending:
        job = JOBS[name]
        if job.needs_feed and finished["load_feed"].get("skipped"):
            staged = _stage_skipped_version(warehouse, job.table)
        else:
            staged = job.stage(warehouse, night)
        if name == stop_in:
            raise NightlyRunInterrupted(
                f"attempt {attempt} of {as_of} stopped inside {name}"
            )
        version = warehouse.publish(
            staged.noting(night=str(as_of), job=name, attempt=attempt)
        )
        finished[name] = version.notes
    report = [
        (job_no, name, *(finished[name][key] for key in ("attempt", *COUNT_COLUMNS)))
        for job_no, name in enumerate(JOBS, start=1)
    ]
    return create_local_df(
        spark, report, f"job_no int, job_name string, attempt int, {COUNTS_SCHEMA}"
    )


def rehearse_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    run_ts: datetime = defaults.RUN_TS,
    on_bad_feed: str = BadFeedPolicy.SKIP,
    stop_in: str = "insert_new_goods",
) -> DataFrame:
    """Simulate failure recovery: interrupt one job, then resume from persisted state alone."""
    output_dir = Warehouse(spark, data_dir, output_dir).output_dir
    run_kwargs = {"as_of": as_of, "run_ts": run_ts, "on_bad_feed": on_bad_feed}
    with suppress(NightlyRunInterrupted):
        resume_nightly(spark, data_dir, output_dir, **run_kwargs, stop_in=stop_in)
    return resume_nightly(spark, data_dir, output_dir, **run_kwargs)


def change_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    run_ts: datetime = defaults.RUN_TS,
    zone: str | None = None,
) -> DataFrame:
    """Report how many rows each job would change if run alone. This dry run writes nothing."""
    night = NightlyParams(as_of, run_ts, zone=zone)
    tables = Warehouse(spark, data_dir, output_dir).read_many(*schemas.TABLES)
    latest_products = feed.load_feed(
        steps.get_run_responses(tables["feed_responses"], run_id=None)
    )
    goods_update = TrackedUpdate(
        tables["goods"],
        lambda goods: catalog.sync_goods(goods, tables["feed_products"], run_ts),
        {"delisted": ["sale_yn"]},
    )
    return union_by_name(
        _build_report_rows(
            tables["push_fatigue"].groupBy().count(), clear_push_fatigue="count, 0L, 0L"
        ),
        _build_report_rows(
            compare_tables(tables["feed_products"], latest_products),
            load_feed=", ".join(COUNT_COLUMNS),
        ),
        _build_report_rows(
            goods_update.counts(),
            delist_missing_goods="rows_before, rows_before, delisted",
            insert_new_goods="rows_before, rows_after, rows_added",
        ),
        *(_dry_run(table, tables, night) for table in UPDATED_COLUMNS),
    )


def _apply_jobs(
    table: str, df: DataFrame, tables: Mapping[str, DataFrame], night: NightlyParams
) -> DataFrame:
    """Apply all of a parent table's counter and streak jobs to ``df``."""
    counter_specs = counters.COUNTERS_BY_TABLE[table]
    child_tables = counters.get_child_tables(counter_specs, tables)
    updates = [counters.counter_update(df, child_tables, night.comparison)]
    if table == "users":
        updates.append(
            streaks.build_streak_reset_update(
                df, tables["activity"], night.as_of, night.zone
            )
        )
    return update_from(df, counters.get_parent_key(counter_specs), *updates)


def _run_table_jobs(
    warehouse: Warehouse, table: str, night: NightlyParams
) -> DataFrame:
    tables = warehouse.read_many(
        table, *{counter.child for counter in counters.COUNTERS_BY_TABLE[table]}
    )
    staged = steps.stage_update(
        warehouse,
        table,
        lambda df: _apply_jobs(table, df, tables, night),
        UPDATED_COLUMNS[table],
    )
    return steps.publish_and_read(warehouse, staged)


def _stage_catalog(warehouse: Warehouse, night: NightlyParams) -> list[Version]:
    """Stage ``feed_products`` and ``goods``, validating the feed before updating the catalog."""
    staged_feed = steps.load_feed(warehouse, night.run_id)
    if staged_feed.is_refused_by(night):
        return [
            _stage_skipped_version(warehouse, "feed_products"),
            _stage_skipped_version(warehouse, "goods"),
        ]

    def stage_goods() -> Version:
        synced = steps.sync_goods(warehouse, staged_feed, night)
        return steps.with_diff_counts(warehouse, synced, ["goods_code", "sale_yn"])

    return run_concurrently(
        warehouse.spark,
        lambda: steps.with_diff_counts(warehouse, staged_feed.products),
        stage_goods,
    )


def _last_feed_was_bad(warehouse: Warehouse) -> bool:
    """Return whether the latest feed was rejected, had invalid responses or had no products."""
    load_metadata = warehouse.current("feed_products").notes
    return bool(
        load_metadata.get("skipped")
        or load_metadata.get("invalid_responses")
        or load_metadata.get("n_products") == 0
    )


def _stage_skipped_version(warehouse: Warehouse, table: str) -> Version:
    n_rows = warehouse.read(table).count()
    unchanged = warehouse.current(table).unchanged()
    return unchanged.noting(
        skipped=True, rows_before=n_rows, rows_after=n_rows, rows_changed=0
    )


def _get_or_create_start_record(
    warehouse: Warehouse, attempts: Journal, night: NightlyParams
) -> dict[str, Any]:
    """Return the run's parameters and each table's version at the start of the first attempt."""
    parameters = {name: str(value) for name, value in asdict(night).items()}
    parameters["snapshot"] = {
        job.table: warehouse.snapshot_id(job.table) for job in JOBS.values()
    }
    for _, record in attempts.newest_first():
        if record["parameters"] != parameters:
            raise ValueError(
                f"this night was begun with other parameters: {record['parameters']}"
            )
        return record
    latest = {job.table: warehouse.latest(job.table) for job in JOBS.values()}
    versions = {
        table: version.number if version else 0 for table, version in latest.items()
    }
    return {"parameters": parameters, "versions": versions}


def _get_finished_jobs(
    warehouse: Warehouse, start_versions: Mapping[str, int], night: NightlyParams
) -> dict[str, Mapping[str, Any]]:
    return {
        version.notes["job"]: version.notes
        for table, start_version in start_versions.items()
        for version in takewhile(
            lambda v, start=start_version: v.number > start, warehouse.history(table)
        )
        if version.notes.get("night") == str(night.as_of)
    }


def _dry_run(
    table: str, tables: Mapping[str, DataFrame], night: NightlyParams
) -> DataFrame:
    columns_by_job = UPDATED_COLUMNS[table]
    update = TrackedUpdate(
        tables[table], lambda df: _apply_jobs(table, df, tables, night), columns_by_job
    )
    return _build_report_rows(
        update.counts(),
        **{job: f"rows_before, rows_after, {job}" for job in columns_by_job},
    )


def _build_report_rows(counts: DataFrame, **exprs_by_job: str) -> DataFrame:
    """Unpivot the single row of ``counts`` into one report row per job.

    Each job maps to three comma-separated SQL expressions, in ``COUNT_COLUMNS`` order.
    """
    values = ", ".join(
        f"'{name}', '{JOBS[name].table}', {exprs}"
        for name, exprs in exprs_by_job.items()
    )
    columns = ", ".join(("job_name", "table_name", *COUNT_COLUMNS))
    return counts.selectExpr(f"stack({len(exprs_by_job)}, {values}) AS ({columns})")
