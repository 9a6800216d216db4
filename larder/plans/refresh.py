"""Incremental warehouse refresh: new source rows through staging, dimensions, facts, reports.

One call is one scheduled run. Staging reads what arrived since the last run; every later job
takes the staged rows that have changed since it ran last, however old their own times are, so
records that arrive late are loaded like any others. A run is recorded once at its end, so one
that stops midway leaves the previous warehouse in force and can simply be run again. A run
without new source rows leaves every table as it was.

Records that a job refuses for their values are set aside in ``quarantine`` with a reason, or
fail the run (``on_refused="fail"``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.time import DOCUMENT_START, literal
from larder.operators.lookup import MISS_COLUMNS, Resolved
from larder.operators.merge import insert_if_absent, scd2_changes
from larder.operators.quality import Refusals
from larder.plans import decode, dimensions as dims, facts as fct, reports, staging as stg
from larder.plans.erasure import without_erased
from larder.sources.tables import Sources
from larder.store import Store

LAYERS = ("stg", "dds", "cdm")


@dataclass(frozen=True)
class Batch:
    """The source rows one run can see."""

    bonus_outbox: DataFrame
    bonus_ranks: DataFrame
    bonus_users: DataFrame
    user_docs: DataFrame
    restaurant_docs: DataFrame
    order_docs: DataFrame
    courier_feed: DataFrame
    delivery_feed: DataFrame

    @classmethod
    def from_sources(cls, src: Sources) -> "Batch":
        return cls(**{f: src.read(f) for f in cls.__dataclass_fields__})

    def arrived(self, start, end) -> "Batch":
        """Rows that arrived in ``[start, end)``: exported or fetched then.

        Outbox rows arrive in order of their ids, so each bound is the greatest id whose event happened before it;
        late events stay with their neighbours by id. ``None`` leaves a bound open. Ranks and loyalty users have no
        arrival time and are offered to every run (their id cursors skip what is already staged).
        """

        def win(df, col):
            c = F.col(col)
            cond = F.lit(True)
            if start is not None:
                cond = cond & (c >= literal(start))
            if end is not None:
                cond = cond & (c < literal(end))
            return df.where(cond)

        def last_id(before) -> int:
            found = self.bonus_outbox.where(F.col("event_ts") < literal(before)).agg(F.max("id")).first()[0]
            return -1 if found is None else found

        outbox = self.bonus_outbox
        if start is not None:
            outbox = outbox.where(F.col("id") > last_id(start))
        if end is not None:
            outbox = outbox.where(F.col("id") <= last_id(end))
        return replace(
            self,
            bonus_outbox=outbox,
            user_docs=win(self.user_docs, "exported_at"),
            restaurant_docs=win(self.restaurant_docs, "exported_at"),
            order_docs=win(self.order_docs, "exported_at"),
            courier_feed=win(self.courier_feed, "fetched_at"),
            delivery_feed=win(self.delivery_feed, "fetched_at"),
        )


def _max(df: DataFrame, col: str):
    return df.agg(F.max(col).alias("m")).first()["m"]


# ------------------------------------------------------------------ staging
def _arrived_since(store: Store, rows: DataFrame, column: str, job: str) -> DataFrame:
    """Rows that arrived after those of the last run of ``job``."""
    new = stg.read_since(rows, column, store.position(job))
    store.set_position(job, _max(new, column))
    return new


def load_staging(store: Store, batch: Batch, refusals: Refusals, documents_by: str = "exported_at") -> None:
    """Stage new source rows.

    Documents are new by when they were exported. With ``documents_by="update_ts"`` they are new by their own time
    instead, which skips versions that are exported behind a newer document.
    """
    for table, rows in (
        ("stg_bonus_events", batch.bonus_outbox),
        ("stg_bonus_ranks", batch.bonus_ranks),
        ("stg_bonus_users", batch.bonus_users),
    ):
        folder = store.write(table, stg.stage_id_rows(stg.read_since(rows, "id", store.cursor(table))))
        store.set_cursor(table, _max(store.read_folder(table, folder), "id"))
    for table, source in stg.DOCUMENT_SOURCES.items():
        docs, start = getattr(batch, source), DOCUMENT_START
        if documents_by == "exported_at":
            docs = _arrived_since(store, docs, "exported_at", table)
        else:
            start = store.cursor(table) or start
        folder = store.write(table, without_erased(store, table, stg.stage_documents(docs, start)))
        store.set_cursor(table, _max(store.read_folder(table, folder), "update_ts"))

    runs = _arrived_since(store, batch.courier_feed, "fetched_at", "stg_couriers")
    existing = store.read("stg_couriers").join(stg.courier_runs(runs).select("object_id").distinct(), "object_id", "left_semi")
    store.write("stg_couriers", stg.stage_couriers(runs, existing))

    reads = _arrived_since(store, batch.delivery_feed, "fetched_at", "stg_deliveries")
    refusals.add("stg_deliveries", stg.unreadable_deliveries(reads))
    folder = store.write("stg_deliveries", without_erased(store, "stg_deliveries", stg.stage_deliveries(reads)))
    store.set_cursor("stg_deliveries", _max(store.read_folder("stg_deliveries", folder), "delivery_ts"))


# ------------------------------------------------------------------ dimensional layer
def _orders(store: Store, staged: DataFrame) -> Resolved:
    return dims.orders_dimension(
        staged, store.read("dm_users"), dims.current(store.read("dm_restaurants")), store.read("dm_timestamps"), keep=store.keep
    )


def _deliveries(store: Store, staged: DataFrame):
    return dims.deliveries_dimension(
        staged, store.read("dm_orders"), store.read("dm_couriers"), store.read("dm_timestamps"), keep=store.keep
    )


def _facts(store: Store, staged: DataFrame):
    return fct.sales_fact(staged, dims.current(store.read("dm_products")), store.read("dm_orders"), keep=store.keep)


def _changed(store: Store, table: str, job: str, column: str) -> DataFrame:
    """Staged rows that changed since ``job`` ran last; its cursor moves to their greatest ``column``."""
    rows = store.changes(table, store.position(job))
    store.set_position(job, store.last_write(table))
    store.set_cursor(job, _max(rows, column))
    return rows


def _add_instants(store: Store, instants: DataFrame) -> None:
    store.write("dm_timestamps", insert_if_absent(store.read("dm_timestamps"), dims.timestamps_dimension(instants).loaded, ["ts"]))


def load_dimensions(store: Store, refusals: Refusals) -> None:
    def written(table: str, rows: DataFrame) -> DataFrame:
        return store.read_folder(table, store.write(table, rows))

    users = dims.users_dimension(_changed(store, "stg_users", "dm_users", "update_ts"))
    refusals.add("dm_users", users.rejected, written("dm_users", users.loaded).select("user_id"))

    restaurants = _changed(store, "stg_restaurants", "dm_restaurants", "update_ts")
    named = dims.restaurant_changes(restaurants)
    refusals.add("dm_restaurants", dims.unnamed_restaurants(restaurants), named.select("restaurant_id"))
    changes = scd2_changes(dims.current(store.read("dm_restaurants")), named, ["restaurant_id"], ["restaurant_name"])
    store.write("dm_restaurants", dims.with_version_id(changes, "restaurant_id"))

    menus = _changed(store, "stg_restaurants", "dm_products", "update_ts")
    entries = dims.product_entries(menus, dims.current(store.read("dm_restaurants")))
    refusals.add("dm_products", entries.rejected, entries.loaded.select(F.concat_ws("/", "restaurant_id", "product_id")))
    tracked = ["restaurant_id", "restaurant_ref", "product_name", "product_price"]
    changes = scd2_changes(
        dims.current(store.read("dm_products")), entries.loaded.select("product_id", *tracked, "active_from"), ["product_id"], tracked
    )
    store.write("dm_products", dims.with_version_id(changes, "product_id"))

    orders_in = _changed(store, "stg_orders", "dm_orders", "update_ts")
    ts_orders = _changed(store, "stg_orders", "dm_timestamps_orders", "update_ts")
    _add_instants(store, dims.instants(ts_orders, _changed(store, "stg_deliveries", "dm_timestamps_deliveries", "delivery_ts")))

    orders = _orders(store, orders_in)
    loaded_orders = written("dm_orders", orders.loaded)

    couriers = dims.couriers_dimension(_changed(store, "stg_couriers", "dm_couriers", "processed_ts"))
    refusals.add("dm_couriers", couriers.rejected, written("dm_couriers", couriers.loaded).select("courier_id"))

    deliveries, refused = _deliveries(store, _changed(store, "stg_deliveries", "dm_deliveries", "delivery_ts"))
    loaded_deliveries = written("dm_deliveries", deliveries.loaded)
    refusals.add("dm_deliveries", refused, loaded_deliveries.select("delivery_id"))

    events = _changed(store, "stg_bonus_events", "fct_product_sales", "event_ts")
    sales, refused = _facts(store, events)
    refusals.add("fct_product_sales", decode.unreadable_events(events).unionByName(refused.select("record_key", "reason")))
    loaded_sales = written("fct_product_sales", sales.loaded)

    loaded = (
        loaded_orders.select(F.lit("dm_orders").alias("job"), F.col("order_key").alias("source_key"))
        .unionByName(loaded_deliveries.select(F.lit("dm_deliveries").alias("job"), F.col("delivery_id").alias("source_key")))
        .unionByName(
            loaded_sales.select(
                F.lit("fct_product_sales").alias("job"), F.concat_ws("/", "order_key", "product_id").alias("source_key")
            )
        )
    )
    misses = merge_misses(store.read("lookup_misses"), loaded, [orders.misses, deliveries.misses, sales.misses])
    store.write("lookup_misses", misses, replace=True)
    store.write("missed_lines", sales.unresolved)


def merge_misses(old: DataFrame, loaded: DataFrame, new: list[DataFrame]) -> DataFrame:
    """Unresolved misses after a run: old misses of records not loaded now, replaced by new ones."""
    fresh = new[0]
    for m in new[1:]:
        fresh = fresh.unionByName(m)
    fresh = fresh.select(*MISS_COLUMNS)
    keep = old.join(loaded, ["job", "source_key"], "left_anti").join(fresh.select("job", "source_key"), ["job", "source_key"], "left_anti")
    return keep.select(*MISS_COLUMNS).unionByName(fresh.dropDuplicates(["job", "source_key", "ref_kind"]))


def retry_misses(store: Store) -> int:
    """Resubmit records that a lookup dropped, against the current dimensions, until a round resolves nothing.

    Missed orders and deliveries are read from staging by key, so their latest staged version is the one retried;
    missed sales lines are kept as chosen in ``missed_lines``. Only stored misses are read, so a round costs what is
    missing. Returns the number of rounds that loaded something.
    """
    productive = 0
    while True:
        pending = store.read("lookup_misses")

        def staged(table: str, job: str) -> DataFrame:
            keys = pending.where(F.col("job") == job).select(F.col("source_key").alias("object_id")).distinct()
            return store.read(table).join(keys, "object_id", "left_semi")

        orders = _orders(store, staged("stg_orders", "dm_orders"))
        order_folder = store.write("dm_orders", orders.loaded)
        deliveries, _ = _deliveries(store, staged("stg_deliveries", "dm_deliveries"))
        missed_lines = pending.where(F.col("job") == "fct_product_sales").select(F.col("source_key").alias("_k")).distinct()
        line_key = F.concat_ws("/", F.coalesce("order_key", F.lit("")), F.coalesce("product_id", F.lit("")))
        lines = store.read("missed_lines").join(missed_lines, line_key == F.col("_k"), "left_semi")
        sales = fct.resolve_lines(lines, dims.current(store.read("dm_products")), store.read("dm_orders"))
        folders = [
            ("dm_orders", order_folder),
            ("dm_deliveries", store.write("dm_deliveries", deliveries.loaded)),
            ("fct_product_sales", store.write("fct_product_sales", sales.loaded)),
        ]
        loaded = sum(store.read_folder(t, folder).count() for t, folder in folders)
        store.write("lookup_misses", orders.misses.unionByName(deliveries.misses).unionByName(sales.misses), replace=True)
        store.write("missed_lines", sales.unresolved, replace=True)
        if loaded == 0:
            return productive
        productive += 1


# ------------------------------------------------------------------ reports
def load_reports(store: Store, run_date: dt.date | None, refusals: Refusals) -> None:
    """Recompute both reports; the ledger covers the month before ``run_date``, or all months without one."""
    facts, orders = store.read("fct_product_sales"), store.read("dm_orders")
    settlement = reports.settlement_report(facts, orders, store.read("dm_restaurants"), store.read("dm_products"), store.keep)
    day = F.concat_ws("/", "restaurant_id", F.col("settlement_date").cast("string"))
    refusals.add("settlement_report", settlement.rejected.select(day.alias("record_key"), "reason"), settlement.rows.select(day))
    store.write("settlement_report", settlement.rows)

    ledger = reports.courier_ledger(store.read("dm_deliveries"), orders, store.read("dm_couriers"), facts, run_date, keep=store.keep)
    month = F.concat_ws("/", "courier_id", F.format_string("%04d-%02d", "settlement_year", "settlement_month"))
    job = "courier_ledger" if run_date else "courier_ledger_all_months"
    refusals.add(job, ledger.rejected.select(month.alias("record_key"), "reason"), ledger.rows.select(month))
    store.write("courier_ledger", ledger.rows)


def refresh(
    store: Store,
    batch: Batch,
    run_date: dt.date | None,
    layers=LAYERS,
    retry: bool = False,
    on_refused: str = "divert",
    documents_by: str = "exported_at",
) -> int:
    """Carry ``batch`` through the chosen layers and record the run; returns its number.

    If anything fails, a refused record with ``on_refused="fail"`` included, all tables and cursors stay as they were.
    """
    refusals = Refusals(on_refused)
    try:
        if "stg" in layers:
            load_staging(store, batch, refusals, documents_by)
        if "dds" in layers:
            load_dimensions(store, refusals)
            if retry:
                retry_misses(store)
        if "cdm" in layers:
            load_reports(store, run_date, refusals)
        refusals.write(store)
        return store.commit()
    except Exception:
        store.discard()
        raise
