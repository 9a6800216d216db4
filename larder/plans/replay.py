"""The warehouse that scheduled runs leave behind, built for all runs at once.

Run after run, each source row would be staged with those that arrived together, and each report worked out over all that
is known by then. What a run loads follows from when a version was the latest staged one and when the records it refers
to were known. So each job here handles the rows of all runs together: column ``since`` has the number of the run that
brought a row, and ``until`` that of the run that replaced it. The store gets the same folders, cursors and positions as
from :func:`larder.plans.refresh.refresh` run by run, and later runs can go on from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import DOCUMENT_START, literal, micros_between, minus_one_microsecond, month_bounds_before, open_end
from larder.operators.quality import union
from larder.plans import decode, dimensions as dims, facts as fct, reports, staging as stg
from larder.plans.refresh import Batch
from larder.plans.resubmit import DOCUMENT, while_latest
from larder.store import Store

RUN = ("since",)
# The tables that a run writes, in its order.
WRITES = (
    "stg_bonus_events", "stg_bonus_ranks", "stg_bonus_users", "stg_users", "stg_restaurants", "stg_orders", "stg_couriers", "stg_deliveries",
    "dm_users", "dm_restaurants", "dm_products", "dm_timestamps", "dm_orders", "dm_couriers", "dm_deliveries", "fct_product_sales",
    "lookup_misses", "missed_lines", "settlement_report", "courier_ledger", "quarantine",
)
# Staged table and column that each job's cursor follows.
CURSORS = {
    "stg_bonus_events": {"id": ("stg_bonus_events",), "event_ts": ("fct_product_sales",)},
    "stg_bonus_ranks": {"id": ("stg_bonus_ranks",)},
    "stg_bonus_users": {"id": ("stg_bonus_users",)},
    "stg_users": {"update_ts": ("stg_users", "dm_users")},
    "stg_restaurants": {"update_ts": ("stg_restaurants", "dm_restaurants", "dm_products")},
    "stg_orders": {"update_ts": ("stg_orders", "dm_orders", "dm_timestamps_orders")},
    "stg_couriers": {"processed_ts": ("dm_couriers",)},
    "stg_deliveries": {"delivery_ts": ("stg_deliveries", "dm_deliveries", "dm_timestamps_deliveries")},
}
ARRIVALS = {
    "stg_users": ("user_docs", "exported_at"),
    "stg_restaurants": ("restaurant_docs", "exported_at"),
    "stg_orders": ("order_docs", "exported_at"),
    "stg_couriers": ("courier_feed", "fetched_at"),
    "stg_deliveries": ("delivery_feed", "fetched_at"),
}


def with_runs(batch: Batch, start: dt.datetime, every: dt.timedelta, runs: int) -> Batch:
    """The source rows with the run that each arrives in, as :meth:`Batch.arrived` deals them out."""

    def run_at(column: str) -> Column:
        passed = F.floor(micros_between(literal(start), F.col(column)) / F.lit(every // dt.timedelta(microseconds=1)))
        run = F.when(F.col(column).isNotNull(), F.greatest(F.lit(0), F.least(F.lit(runs - 1), passed)))
        return (F.coalesce(run, F.lit(0)) if runs == 1 else run).cast("int")

    def dealt(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn("since", run_at(column)).where("since is not null")

    outbox = batch.bonus_outbox
    greatest = dict(outbox.where("event_ts is not null").groupBy(run_at("event_ts").alias("run")).agg(F.max("id")).collect())  # one row for each run
    last_ids = [max((i for r, i in greatest.items() if r < run), default=-1) for run in range(1, runs)]
    behind = F.filter(F.array(*[F.lit(i).cast("long") for i in last_ids]), lambda last: last < F.col("id")) if last_ids else F.array()
    return replace(
        batch,
        bonus_outbox=outbox.withColumn("since", F.size(behind)),
        bonus_ranks=batch.bonus_ranks.withColumn("since", F.lit(0)),
        bonus_users=batch.bonus_users.withColumn("since", F.lit(0)),
        **{source: dealt(getattr(batch, source), column) for source, column in ARRIVALS.values()},
    )


def held(rows: DataFrame, *key: str) -> DataFrame:
    """Rows with the run that replaced them, given one row for each key and run that wrote it."""
    return rows.withColumn("until", F.lead("since").over(Window.partitionBy(*key).orderBy("since")))


def known(rows: DataFrame, key: str) -> DataFrame:
    """The id of each key, which stays known from the first run that loaded it."""
    return rows.groupBy(key, "id").agg(F.min("since").alias("since")).withColumn("until", F.lit(None).cast("int"))


def opened_versions(changes: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The versions that :func:`larder.operators.merge.scd2_changes` opens run after run, each with ``until`` and ``next_from``.

    ``changes`` has at most one row for each key and run, so what is folded here has one element for each run.
    """
    change = F.struct("since", "active_from", F.struct(*tracked).alias("tracked"))
    # A null key never finds its open row, so each of its changes stands alone.
    alone = F.when(F.col(key).isNull(), F.col("since")).alias("_alone")
    runs = changes.groupBy(key, alone).agg(F.array_sort(F.collect_list(change)).alias("runs"))

    def merge(opened: Column, new: Column) -> Column:
        last = F.element_at(opened, -1)
        opens = (new["active_from"] > last["active_from"]) & ~new["tracked"].eqNullSafe(last["tracked"])
        return F.when(opens, F.concat(opened, F.array(new))).otherwise(opened)

    versions = runs.select(key, F.aggregate("runs", F.slice("runs", 1, 1), merge).alias("versions"))
    rows = versions.select(key, "versions", F.posexplode("versions").alias("n", "v"))
    following = F.get("versions", F.col("n") + 1)
    return rows.select(
        key, *[F.col(f"v.tracked.{c}").alias(c) for c in tracked], "v.active_from", "v.since",
        following["since"].alias("until"), following["active_from"].alias("next_from"),
    )


def version_writes(versions: DataFrame) -> DataFrame:
    """What the runs write of ``versions``: each when it opens, and again when it closes."""
    opened = versions.withColumn("active_to", open_end())
    closed = versions.where("until is not null").withColumns({"active_to": minus_one_microsecond(F.col("next_from")), "since": F.col("until")})
    return opened.unionByName(closed)


class Replay:
    """One build of all ``runs`` runs in a new store."""

    def __init__(self, store: Store, batch: Batch, start: dt.datetime, every: dt.timedelta, runs: int):
        self.store, self.start, self.every, self.runs = store, start, every, runs
        self.batch = with_runs(batch, start, every, runs)
        self.refused: list[DataFrame] = []
        self.loaded: list[DataFrame] = []

    def run(self) -> Store:
        try:
            self._stage()
            self._load_dimensions()
            self._load_facts()
            self._write_misses()
            self._report_settlement()
            self._report_ledger()
            self._write_quarantine()
            self._set_cursors()
            self.store.commit()
        except Exception:
            self.store.discard()
            raise
        return self.store

    def _write(self, table: str, rows: DataFrame) -> DataFrame:
        return self.store.write_runs(table, rows, "since", self.runs, WRITES.index(table) + 1, len(WRITES))

    def _refuse(self, job: str, refused: DataFrame, loaded: DataFrame | None = None) -> None:
        """Note refused records, and the keys (first column) of those that the job loads."""
        name = F.lit(job).alias("job")
        self.refused.append(refused.select(name, F.coalesce("record_key", F.lit("")).alias("record_key"), "since", "reason"))
        if loaded is not None:
            self.loaded.append(loaded.select(name, F.col(loaded.columns[0]).alias("record_key"), "since"))

    def _each_run(self, since: Column, until: Column) -> Column:
        """The runs from ``since`` on and before ``until``, or to the last; empty if there are none."""
        last = F.coalesce(until, F.lit(self.runs)) - 1
        return F.when(since <= last, F.sequence(since, last))

    # -------------------------------------------------------------- staging
    def _stage(self) -> None:
        batch = self.batch
        self.events = self._write("stg_bonus_events", stg.stage_id_rows(batch.bonus_outbox))
        self._write("stg_bonus_ranks", stg.stage_id_rows(batch.bonus_ranks))
        self._write("stg_bonus_users", stg.stage_id_rows(batch.bonus_users))
        self.documents = {
            table: self._write(table, stg.stage_documents(getattr(batch, source), DOCUMENT_START, per=RUN))
            for table, source in stg.DOCUMENT_SOURCES.items()
        }
        # A courier's content holds since the last listing that changed it, in this run or an earlier one.
        listed = stg.courier_runs(batch.courier_feed, RUN).withColumn("_start", F.when(stg.content_starts(), F.col("fetched_at")))
        last = listed.groupBy("object_id", *RUN).agg(F.max_by("object_value", "fetched_at").alias("object_value"), F.max("_start").alias("_start"))
        so_far = Window.partitionBy("object_id").orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
        self.couriers = self._write("stg_couriers", last.withColumn("processed_ts", F.max("_start").over(so_far)))
        self._refuse("stg_deliveries", stg.unreadable_deliveries(batch.delivery_feed, RUN))
        self.deliveries = self._write("stg_deliveries", stg.stage_deliveries(batch.delivery_feed, RUN))

    # -------------------------------------------------------------- dimensions
    def _load_dimensions(self) -> None:
        users = dims.users_dimension(while_latest(self.documents["stg_users"], "object_id", DOCUMENT), RUN)
        dm_users = self._write("dm_users", users.loaded)
        self._refuse("dm_users", users.rejected, dm_users.select("user_id", "since"))

        staged = while_latest(self.documents["stg_restaurants"], "object_id", DOCUMENT)
        named = dims.restaurant_changes(staged, RUN)
        self._refuse("dm_restaurants", dims.unnamed_restaurants(staged, RUN), named.select("restaurant_id", "since"))
        self.dm_restaurants = self._versions("dm_restaurants", named, "restaurant_id", ["restaurant_name"])

        in_run = self.dm_restaurants.withColumn("since", F.explode(self._each_run(F.col("since"), F.col("until"))))
        entries = dims.product_entries(staged, in_run, RUN)
        self._refuse("dm_products", entries.rejected, entries.loaded.select(F.concat_ws("/", "restaurant_id", "product_id"), "since"))
        tracked = ["restaurant_id", "restaurant_ref", "product_name", "product_price"]
        self.dm_products = self._versions("dm_products", entries.loaded, "product_id", tracked)

        orders = decode.orders(self.documents["stg_orders"], RUN).select(*dims.ORDER_FIELDS, *DOCUMENT)
        orders = self.store.keep(while_latest(orders, "order_key", DOCUMENT).drop("update_ts", "until"))
        instants = orders.select(F.col("order_ts").alias("ts"), "since").unionByName(self.deliveries.select(F.col("delivery_ts").alias("ts"), "since"))
        first = instants.where("ts is not null").groupBy("ts").agg(F.min("since").alias("since"))
        timestamps = known(self._write("dm_timestamps", dims.timestamps_dimension(first, RUN).loaded), "ts")

        self.orders = dims.resolve_orders(orders, known(dm_users, "user_id"), self.dm_restaurants, timestamps, self.store.keep, "since")
        self.dm_orders = self._write("dm_orders", self.orders.loaded)

        couriers = dims.couriers_dimension(self.couriers, RUN)
        self.dm_couriers = self._write("dm_couriers", couriers.loaded)
        self._refuse("dm_couriers", couriers.rejected, self.dm_couriers.select("courier_id", "since"))

        self.delivered, refused = dims.deliveries_dimension(
            self.deliveries, known(self.dm_orders, "order_key"), known(self.dm_couriers, "courier_id"), timestamps, self.store.keep, "since"
        )
        self.dm_deliveries = self._write("dm_deliveries", self.delivered.loaded)
        self._refuse("dm_deliveries", refused, self.dm_deliveries.select("delivery_id", "since"))

    def _versions(self, table: str, changes: DataFrame, key: str, tracked: list[str]) -> DataFrame:
        """Write a versioned dimension; returns its versions, open in the runs that each was current in."""
        versions = self.store.keep(dims.with_version_id(opened_versions(changes, key, tracked), key))
        self._write(table, version_writes(versions))
        return versions.drop("next_from").withColumn("active_to", open_end())

    # -------------------------------------------------------------- facts and misses
    def _load_facts(self) -> None:
        self.sales, refused = fct.sales_fact(self.events, self.dm_products, known(self.dm_orders, "order_key"), self.store.keep, "since")
        unreadable = decode.unreadable_events(self.events, RUN)
        self._refuse("fct_product_sales", unreadable.unionByName(refused.select("record_key", "reason", "since")))
        self.fct_sales = self._write("fct_product_sales", self.sales.loaded)

    def _write_misses(self) -> None:
        """Write the misses that are left after the last run: those of a record's last try that no later run made good."""
        def keys(job: str, rows: DataFrame, *key: str) -> DataFrame:
            return rows.select(F.lit(job).alias("job"), F.concat_ws("/", *key).alias("source_key"), F.col("since").alias("_loaded"))

        loaded = union([
            keys("dm_orders", self.dm_orders, "order_key"),
            keys("dm_deliveries", self.dm_deliveries, "delivery_id"),
            keys("fct_product_sales", self.fct_sales, "order_key", "product_id"),
        ])
        record = Window.partitionBy("job", "source_key")
        misses = union([self.orders.misses, self.delivered.misses, self.sales.misses]).withColumn("_last", F.max("since").over(record)).where("since = _last")
        later = (misses["job"] == loaded["job"]) & (misses["source_key"] == loaded["source_key"]) & (loaded["_loaded"] > misses["since"])
        self._write("lookup_misses", misses.join(loaded, later, "left_anti").withColumn("since", F.lit(self.runs - 1)))
        self._write("missed_lines", self.sales.unresolved)

    # -------------------------------------------------------------- reports
    def _report_settlement(self) -> None:
        """Every run's settlement over all that it knows."""
        self.facts = while_latest(self.fct_sales, ["product_ref", "order_ref"], ("event_ts", "event_id", "since"))
        self.order_states = held(self.dm_orders, "order_key")
        lines = reports.settlement_lines(self.facts, self.order_states, self.dm_restaurants, self.dm_products)
        runs = self._each_run(*reports.holding(("fact", "order", "restaurant", "product")))
        keys = ("restaurant_id", "restaurant_name", "settlement_date", "since")
        sums = reports.settlement_sums(lines.withColumn("since", F.explode(runs)), F.col("product_price"), keys)
        settlement = reports.finish_settlement(sums, keep=self.store.keep, extra=RUN)
        day = F.concat_ws("/", "restaurant_id", F.col("settlement_date").cast("string")).alias("record_key")
        self._refuse("settlement_report", settlement.rejected.select(day, "since", "reason"), settlement.rows.select(day, "since"))
        self._write("settlement_report", settlement.rows)

    def _report_ledger(self) -> None:
        """Every run's ledger of the month before its date, which is the day after the run's end."""
        ends = [self.start + self.every * (run + 1) + dt.timedelta(days=1) for run in range(self.runs)]
        months = F.array(*[F.lit(month_bounds_before(end.date())[0]) for end in ends])
        base = reports.ledger_base(held(self.dm_deliveries, "delivery_id"), self.order_states, held(self.dm_couriers, "courier_id"), None)
        runs = self._each_run(*reports.holding(("delivery", "order", "courier")))
        of_month = F.filter(runs, lambda run: F.get(months, run) == F.trunc("order_ts", "month"))
        rows = reports.ledger_rows(base.withColumn("since", F.explode(of_month)), self.facts, "line")
        ledger = reports.ledger_aggregate(rows, self.store.keep, RUN)
        month = F.concat_ws("/", "courier_id", F.format_string("%04d-%02d", "settlement_year", "settlement_month")).alias("record_key")
        self._refuse("courier_ledger", ledger.rejected.select(month, "since", "reason"), ledger.rows.select(month, "since"))
        self._write("courier_ledger", ledger.rows)

    # -------------------------------------------------------------- bookkeeping
    def _write_quarantine(self) -> None:
        """Write refused records, and again with a null reason when a later run loads them."""
        refused = self.store.keep(union(self.refused).groupBy("job", "record_key", "since").agg(F.min("reason").alias("reason")))
        loaded = union(self.loaded).join(refused.select("job", "record_key").distinct(), ["job", "record_key"], "left_semi")
        tries = refused.unionByName(loaded.withColumn("reason", F.lit(None).cast("string")))
        tries = tries.groupBy("job", "record_key", "since").agg(F.min("reason").alias("reason"))
        before = F.lag("reason").over(Window.partitionBy("job", "record_key").orderBy("since"))
        self._write("quarantine", tries.withColumn("_before", before).where("reason is not null or _before is not null"))

    def _set_cursors(self) -> None:
        store = self.store
        for table, columns in CURSORS.items():
            latest = store.read_folders(table).agg(*[F.max(c).alias(c) for c in columns]).first()
            for column, jobs in columns.items():
                for job in jobs:
                    store.set_cursor(job, latest[column])
                    if job != table:
                        store.set_position(job, (self.runs - 1) * len(WRITES) + WRITES.index(table) + 1)
        for table, (source, column) in ARRIVALS.items():
            store.set_position(table, getattr(self.batch, source).agg(F.max(column)).first()[0])
