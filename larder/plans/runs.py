"""Runs of the warehouse over time: first loads, split batches, replays and retries.

Each run keeps its state in a new folder under the shared checkpoint folder and returns a
DataFrame describing the outcome (cursors, staged versions, resulting tables).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.quality import quarantined
from larder.plans.erasure import erase_customer
from larder.plans.refresh import Batch, refresh
from larder.plans.replay import Replay
from larder.schemas import TABLES
from larder.session import scratch_root
from larder.sources.tables import SOURCE_COLUMNS, Sources
from larder.store import WRITE, Store

# Instant splitting the history into two staging batches.
SPLIT_AT = dt.datetime(2024, 2, 15, 0, 0, 0)
# Run date of report recomputations when none is given.
DEFAULT_RUN_DATE = dt.date(2024, 3, 15)
# Batch length of the registered replays. Scheduled runs are half-hourly; a replay with
# coarser batches ends in the same warehouse except for changes one batch folds together.
REPLAY_EVERY = dt.timedelta(days=30)


def new_store(spark: SparkSession, name: str) -> Store:
    return Store(spark, scratch_root(spark, name))


def first_load_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Every load cursor after first full loads of staging and dimensions."""
    store = new_store(spark, "cursors")
    refresh(store, Batch.from_sources(Sources(spark, root)), DEFAULT_RUN_DATE, layers=("stg", "dds"))
    return store.cursors()


def load_with_quarantine(spark: SparkSession, root: str, on_refused: str = "divert") -> DataFrame:
    """A first full load, with the ledger of all months; returns the records that its jobs refused, with a reason each."""
    store = new_store(spark, "quarantine")
    refresh(store, Batch.from_sources(Sources(spark, root)), None, on_refused=on_refused)
    return quarantined(store)


def erased_records(spark: SparkSession, root: str, user_id: str) -> DataFrame:
    """A first full load, and the records that erasing one customer overwrites in it."""
    store = new_store(spark, "erasure")
    refresh(store, Batch.from_sources(Sources(spark, root)), DEFAULT_RUN_DATE, layers=("stg", "dds"))
    return erase_customer(store, user_id)


def staged_versions(store: Store) -> DataFrame:
    """One row per staging job and key with the version time of the staged row."""
    parts = [
        store.read("stg_bonus_events").select(F.lit("stg_bonus_events").alias("job"), F.col("id").cast("string").alias("object_key"), F.col("event_ts").alias("version_ts")),
        store.read("stg_couriers").select(F.lit("stg_couriers").alias("job"), F.col("object_id").alias("object_key"), F.col("processed_ts").alias("version_ts")),
        store.read("stg_deliveries").select(F.lit("stg_deliveries").alias("job"), F.col("object_id").alias("object_key"), F.col("delivery_ts").alias("version_ts")),
    ]
    for t in ("stg_users", "stg_restaurants", "stg_orders"):
        parts.append(store.read(t).select(F.lit(t).alias("job"), F.col("object_id").alias("object_key"), F.col("update_ts").alias("version_ts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_batches(batch: Batch, at: dt.datetime) -> tuple[Batch, Batch]:
    """Two batches by arrival at ``at``."""
    return batch.arrived(None, at), batch.arrived(at, None)


def staging_two_batches(spark: SparkSession, root: str, at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Stage the sources in two runs split by arrival; cursors carry over between them."""
    store = new_store(spark, "two-batches")
    first, second = split_batches(Batch.from_sources(Sources(spark, root)), at)
    for batch in (first, second):
        refresh(store, batch, DEFAULT_RUN_DATE, layers=("stg",), documents_by="update_ts")
    return staged_versions(store)


def _differences(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """Rows before, rows after, and how many stand in only one of the two; each side is read once."""
    sides = before.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(after.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
    rows = sides.groupBy(*before.columns).agg(F.sum("_old").alias("old"), F.sum("_new").alias("new"))
    return tuple(n or 0 for n in rows.agg(F.sum("old"), F.sum("new"), F.sum(F.abs(F.col("old") - F.col("new")))).first())


def refresh_and_rerun(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Run the whole refresh, then run it again with no new rows; report what the rerun changed.

    Parts are immutable, so the tables read after the first commit keep showing that state.
    """
    store = new_store(spark, "refresh")
    batch = Batch.from_sources(Sources(spark, root))
    refresh(store, batch, run_date)
    before = {t: store.read(t) for t in TABLES}
    refresh(store, batch, run_date)
    rows = []
    for t, df in before.items():
        after = store.read(t)
        rows.append((t, TABLES[t].layer, *_differences(df, after)))
    return spark.createDataFrame(rows, "table_name string, layer string, rows_first bigint, rows_rerun bigint, changed_rows bigint")


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Declare (or reset) every warehouse table and check the raw inputs match their declared columns.

    One row per declared column of every warehouse table (with its row count, 0 after a
    reset) and per raw input table (with its row count).
    """
    store = new_store(spark, "init")
    for t in TABLES:
        store.reset(t)
    store.commit()
    rows = []
    for t, spec in TABLES.items():
        for pos, f in enumerate(spec.schema.fields):
            rows.append((spec.layer, t, pos, f.name, f.dataType.simpleString(), f.name in spec.key))
    declared = spark.createDataFrame(rows, "layer string, table_name string, position int, column_name string, data_type string, is_key boolean")
    counts = None
    for t in TABLES:
        c = store.read(t).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    src = Sources(spark, root)
    raw = []
    for name, cols in SOURCE_COLUMNS.items():
        df = src.read(name)
        for pos, f in enumerate(df.schema.fields):
            raw.append(("source", name, pos, f.name, f.dataType.simpleString(), False))
        c = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = counts.unionByName(c)
    declared = declared.unionByName(spark.createDataFrame(raw, declared.schema))
    return declared.join(counts, "table_name", "left")


def replay(
    spark: SparkSession,
    root: str,
    every: dt.timedelta,
) -> Store:
    """Replay the history in runs that each load what arrived in ``every``, all in one pass.

    The report date of each run is the day after its end, as a scheduled run would see.
    """
    batch = Batch.from_sources(Sources(spark, root))
    lo, hi = arrival_bounds(batch)
    store = new_store(spark, "replay")
    if lo is None:
        return store
    start = dt.datetime.combine(lo.date(), dt.time())
    return Replay(store, batch, start, every, (hi - start) // every + 1).run()


def arrival_bounds(batch: Batch):
    """Earliest and latest arrival instant over all sources (one small aggregate each)."""
    cols = (
        (batch.bonus_outbox, "event_ts"),
        (batch.user_docs, "exported_at"),
        (batch.restaurant_docs, "exported_at"),
        (batch.order_docs, "exported_at"),
        (batch.courier_feed, "fetched_at"),
        (batch.delivery_feed, "fetched_at"),
    )
    lows, highs = [], []
    for df, c in cols:
        r = df.agg(F.min(c), F.max(c)).first()
        if r[0] is not None:
            lows.append(r[0])
            highs.append(r[1])
    return (min(lows), max(highs)) if lows else (None, None)


def replayed_settlement(spark: SparkSession, root: str, every: dt.timedelta = REPLAY_EVERY) -> DataFrame:
    """The settlement report of a warehouse built by replaying the history batch after batch."""
    store = replay(spark, root, every)
    return store.read("settlement_report")


def settlement_drift(spark: SparkSession, root: str, every: dt.timedelta = REPLAY_EVERY) -> DataFrame:
    """How each day's settlement changed between successive scheduled recomputations.

    Every run writes its recomputed report rows to one folder; ordered by run they give each
    (restaurant, day) row's sequence of values. ``change`` is ``changed`` when a run
    recomputed the row with a different name or amounts, and ``not_recomputed`` when a run
    no longer produced a row the previous run produced (its sales now belong to closed
    versions; the stored row keeps its old values). The table of runs has one row per run.
    """
    store = replay(spark, root, every)
    paths = store.folders("settlement_report")
    schema = TABLES["settlement_report"].schema.add(WRITE, "long")
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    cols = ["restaurant_name", "orders_count", "orders_total_sum", "order_processing_fee", "restaurant_reward_sum"]
    run_order = Window.orderBy(WRITE)
    next_run = rows.select(WRITE).distinct().select(WRITE, F.lead(WRITE).over(run_order).alias("_next_run"))
    w = Window.partitionBy("restaurant_id", "settlement_date").orderBy(WRITE)
    marked = rows.select(
        "restaurant_id", "settlement_date", WRITE, *cols,
        *[F.lag(c).over(w).alias(f"previous_{c}") for c in cols],
        F.lag(WRITE).over(w).alias("_prev_run"),
        F.lead(WRITE).over(w).alias("_next_seen"),
    ).join(F.broadcast(next_run), WRITE)
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    changed = marked.where(F.col("_prev_run").isNotNull() & differs).select(
        "restaurant_id", "settlement_date", F.col(WRITE).alias("run"), F.lit("changed").alias("change"),
        *cols, *[f"previous_{c}" for c in cols],
    )
    vanished = marked.where(
        F.col("_next_run").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_run")))
    ).select(
        "restaurant_id", "settlement_date", F.col("_next_run").alias("run"), F.lit("not_recomputed").alias("change"),
        *[F.lit(None).cast(TABLES["settlement_report"].schema[c].dataType).alias(c) for c in cols],
        *[F.col(c).alias(f"previous_{c}") for c in cols],
    )
    return changed.unionByName(vanished)
