"""The ten nightly jobs as steps that stage the next version of a table.

The caller is responsible for publishing. The version's notes hold ``rows_before``, ``rows_after``
and ``rows_changed``, so the data and its metrics are committed atomically.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nightkeep import defaults, schemas
from nightkeep.functions.comparison import StringComparison
from nightkeep.operators import catalog, counters, feed, streaks
from nightkeep.operators.changes import TrackedUpdate, compare_tables
from nightkeep.operators.feed import BadFeedPolicy
from nightkeep.operators.joins import repartition_if_small
from nightkeep.sources.warehouse import Version, Warehouse
from nightkeep.threads import run_concurrently

log = logging.getLogger(__name__)

FEED_ISSUES = "feed_issues"
ISSUES_SCHEMA = StructType(
    [*schemas.FEED_RESPONSES, StructField("severity", schemas.STRING)]
)


@dataclass(frozen=True)
class NightlyParams:
    """Parameters of a nightly run. Without a ``run_id``, the latest vendor run is used."""

    as_of: date = defaults.AS_OF
    run_ts: datetime = defaults.RUN_TS
    on_bad_feed: str = BadFeedPolicy.SKIP
    run_id: str | None = None
    zone: str | None = None
    comparison: StringComparison = StringComparison.EXACT

    def __post_init__(self) -> None:
        if self.on_bad_feed not in tuple(BadFeedPolicy):
            raise ValueError(
                f"on_bad_feed must be 'skip' or 'propagate', not {self.on_bad_feed!r}"
            )


@dataclass(frozen=True)
class StagedFeed:
    """A vendor run that has been parsed and written, but not yet published as the staging table."""

    products: Version
    is_sound: bool

    def is_refused_by(self, night: NightlyParams) -> bool:
        """Return whether the bad-feed policy blocks the staging and catalog updates."""
        is_rejected = night.on_bad_feed == BadFeedPolicy.SKIP and not self.is_sound
        if is_rejected:
            log.error(
                "bad feed, so staging and catalog stay as they are: %s",
                self.products.notes,
            )
        return is_rejected


def stage_update(
    warehouse: Warehouse,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    tracked_columns: Mapping[str, Sequence[str]],
) -> Version:
    """Apply ``transform`` to a table and stage the result, counting changes during the write."""
    observation = Observation()
    updated_df = TrackedUpdate(
        warehouse.read(table), transform, tracked_columns
    ).observed(observation)
    return warehouse.stage(table, updated_df).noting(**observation.get)


def stage_with_row_count(
    warehouse: Warehouse, table: str, df: DataFrame, partition_by: str | None = None
) -> tuple[Version, int]:
    """Stage ``df``, counting its rows during the write."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("n_rows"))
    return warehouse.stage(table, observed_df, partition_by), observation.get["n_rows"]


def with_diff_counts(
    warehouse: Warehouse, staged: Version, columns: Sequence[str] = ("*",)
) -> Version:
    """Diff the staged data against the current table and add the counts to the version's notes.

    For an update by key, comparing the key and the updated ``columns`` gives the same counts as
    comparing full rows, since all rows of a key get the same values and no other column changes.
    """
    before_df = warehouse.read(staged.table)
    after_df = warehouse.open(staged)
    counts_df = compare_tables(before_df.select(*columns), after_df.select(*columns))
    return staged.noting(**counts_df.first().asDict())


def publish_and_read(warehouse: Warehouse, staged: Version) -> DataFrame:
    """Publish a version and return the table as written."""
    return warehouse.open(warehouse.publish(staged))


def clear_push_fatigue(warehouse: Warehouse) -> Version:
    """Stage an empty version of ``push_fatigue``."""
    pushes = warehouse.read("push_fatigue")
    staged = warehouse.stage("push_fatigue", pushes.limit(0))
    n_before, n_after = run_concurrently(
        warehouse.spark, pushes.count, warehouse.open(staged).count
    )
    return staged.noting(rows_before=n_before, rows_after=n_after, rows_changed=0)


def reset_streaks(
    warehouse: Warehouse, night: NightlyParams, activity: DataFrame | None = None
) -> Version:
    """Stage ``users`` with lapsed streaks reset to 0. ``activity`` defaults to the stored table."""
    if activity is None:
        activity = warehouse.read_many("users", "activity")["activity"]
    return stage_update(
        warehouse,
        "users",
        lambda users: streaks.reset_streaks(users, activity, night.as_of, night.zone),
        {"streaks_reset": ["continue_num"]},
    )


def recount(
    warehouse: Warehouse,
    *specs: counters.CounterSpec,
    comparison: StringComparison = StringComparison.EXACT,
) -> Version:
    """Stage the parent table of ``specs`` with those counters recomputed."""
    table = specs[0].parent
    tables = warehouse.read_many(table, *{spec.child for spec in specs})
    return stage_update(
        warehouse,
        table,
        lambda parent: counters.recount(
            parent, counters.get_child_tables(specs, tables), comparison
        ),
        {f"{spec.column}_changed": [spec.column] for spec in specs},
    )


def get_run_responses(responses: DataFrame, run_id: str | None) -> DataFrame:
    """Return the responses of one run, by default the latest. A literal id enables scan pruning."""
    if run_id is None:
        run_id = responses.agg(F.max("run_id")).first()[0]
    return repartition_if_small(responses.filter(F.col("run_id") == run_id))


def load_feed(warehouse: Warehouse, run_id: str | None) -> StagedFeed:
    """Stage a run's products, and publish its invalid and empty responses to ``feed_issues``.

    A single pass parses the run and writes both outputs as separate partitions.
    """
    responses = get_run_responses(warehouse.read("feed_responses"), run_id)
    observation = Observation()
    listings = feed.listings(responses).observe(
        observation, F.max("run_id").alias("run_id"), *feed.run_totals()
    )
    classified_df = listings.withColumns(
        {"severity": feed.severity(), "is_product": F.isnotnull("place")}
    )
    (folder,) = warehouse.stage(
        "feed_products", classified_df, partition_by="is_product"
    ).folders
    totals = observation.get
    n_invalid = totals["invalid_responses"]
    n_empty = totals["empty_responses"]
    product_paths = (f"{folder}/is_product=true",) if totals["n_products"] else ()
    issue_paths = (f"{folder}/is_product=false",) if n_invalid or n_empty else ()

    warehouse.publish(Version(FEED_ISSUES, ISSUES_SCHEMA, issue_paths, notes=totals))
    if n_invalid:
        log.error(
            "run %s has %d invalid responses; see %s",
            totals["run_id"],
            n_invalid,
            *issue_paths,
        )
    if n_empty:
        log.warning(
            "run %s has %d responses without products", totals["run_id"], n_empty
        )
    return StagedFeed(
        Version("feed_products", schemas.FEED_PRODUCTS, product_paths, notes=totals),
        is_sound=bool(product_paths) and not n_invalid,
    )


def delist_missing_goods(warehouse: Warehouse) -> Version:
    """Stage ``goods``, delisting the codes that are missing from the staging table."""
    products = warehouse.read_many("goods", "feed_products")["feed_products"]
    return stage_update(
        warehouse,
        "goods",
        lambda goods: catalog.delist_missing_goods(goods, products),
        {"rows_delisted": ["sale_yn"]},
    )


def insert_new_goods(warehouse: Warehouse, night: NightlyParams) -> Version:
    """Stage ``goods``, appending new codes from the staging table. Only new rows are written."""
    goods, products = warehouse.read_many("goods", "feed_products").values()
    inserts_df = catalog.build_goods_inserts(goods, products, night.run_ts)
    (staged, n_added), n_before = run_concurrently(
        warehouse.spark,
        lambda: stage_with_row_count(warehouse, "goods", inserts_df),
        goods.count,
    )
    appended = warehouse.current("goods").plus(staged).noting(rows_added=n_added)
    n_after = n_before + n_added
    return appended.noting(
        rows_before=n_before, rows_after=n_after, rows_changed=n_added
    )


def sync_goods(
    warehouse: Warehouse, staged_feed: StagedFeed, night: NightlyParams
) -> Version:
    """Stage ``goods``, applying the delistings and inserts from a staged feed in a single write."""
    products = warehouse.open(staged_feed.products)
    return stage_update(
        warehouse,
        "goods",
        lambda goods: catalog.sync_goods(
            goods, products, night.run_ts, night.comparison
        ),
        {"rows_delisted": ["sale_yn"]},
    )
