"""Query functions: each takes ``(spark, root)`` and returns a DataFrame with published columns.

``root`` is the folder holding the raw source tables. These are the entry points a scheduler
or a notebook calls; the work itself lives in :mod:`larder.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import analytics, checks, decode, history, lookback, loyalty, reports, runs
from larder.plans import staging as stg
from larder.plans.dimensions import current
from larder.plans.firstload import FirstLoad
from larder.plans.refresh import Batch
from larder.sources.tables import Sources
from larder.streaming import ingest
from larder.streaming import refresh as stream_refresh

# Run date of the monthly ledger queries: the ledger covers the month before it.
LEDGER_RUN_DATE = dt.date(2024, 3, 15)
# Customer whom ``erase_customer`` erases.
ERASED_CUSTOMER = "6518b6800100000000000000"


def stg_bonus_events(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_bonus_events.select("id", "event_ts", "event_type", "event_value")


def stg_bonus_ranks(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_bonus_ranks.select("id", "name", "bonus_percent", "min_payment_threshold")


def stg_bonus_users(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_bonus_users.select("id", "order_user_id")


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_users.select("object_id", "object_value", "update_ts")


def stg_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_restaurants.select("object_id", "object_value", "update_ts")


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_orders.select("object_id", "object_value", "update_ts")


def stg_couriers(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_couriers.select("object_id", "object_value", "processed_ts")


def stg_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).stg_deliveries


def dm_users(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).dm_users


def dm_couriers(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).dm_couriers


def dm_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).dm_restaurants


def dm_products(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).dm_products.select(
        "id", "restaurant_id", "product_id", "product_name", "product_price", "active_from", "active_to"
    )


def dm_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).dm_timestamps


def dm_orders(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).dm_orders.select(
        "id", "order_key", "user_id", "restaurant_id", "order_ts", "order_status"
    )


def dm_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).dm_deliveries.select(
        "delivery_id", "order_key", "courier_id", "delivery_ts", "address", "rate", "tip_sum"
    )


def fct_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return FirstLoad(spark, root).fct_product_sales.select(
        "product_id", "order_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant"
    )


def lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Every staged record a dimensional lookup dropped, one row per failed reference."""
    w = FirstLoad(spark, root)
    return w.orders.misses.unionByName(w.sales[0].misses).unionByName(w.deliveries[0].misses)


def settlement_report(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    rep = reports.settlement_report(w.fct_product_sales, w.dm_orders, w.dm_restaurants, w.dm_products)
    return rep.rows


def _ledger(spark: SparkSession, root: str, run_date, grain: str) -> DataFrame:
    w = FirstLoad(spark, root)
    rep = reports.courier_ledger(w.dm_deliveries, w.dm_orders, w.dm_couriers, w.fct_product_sales, run_date, grain)
    return rep.rows.select(*reports.LEDGER_COLUMNS)


def courier_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain ledger for the month before the run date."""
    return _ledger(spark, root, LEDGER_RUN_DATE, "line")


def courier_ledger_order_grain(spark: SparkSession, root: str) -> DataFrame:
    """Ledger counting each delivery once with its order's total."""
    return _ledger(spark, root, LEDGER_RUN_DATE, "order")


def courier_ledger_all_months(spark: SparkSession, root: str) -> DataFrame:
    """Line-grain ledger backfilled for every month of the history in one pass."""
    return _ledger(spark, root, None, "line")


def courier_payout_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery behind the ledger of all months, with its part of the payout."""
    w = FirstLoad(spark, root)
    return reports.payout_statement(reports.ledger_base(w.dm_deliveries, w.dm_orders, w.dm_couriers, None), w.fct_product_sales)


# ---------------------------------------------------------------- history
def _history_sources(spark: SparkSession, root: str):
    return Sources(spark, root).read("restaurant_docs")


def restaurant_history(spark: SparkSession, root: str) -> DataFrame:
    return history.restaurant_history(_history_sources(spark, root)).select(
        "restaurant_id", "restaurant_name", "active_from", "active_to"
    )


def product_history(spark: SparkSession, root: str) -> DataFrame:
    return history.product_history(_history_sources(spark, root)).select(
        "product_id", "restaurant_id", "product_name", "product_price", "active_from", "active_to"
    )


def restaurant_names_as_of(spark: SparkSession, root: str) -> DataFrame:
    return history.names_as_of(history.restaurant_history(_history_sources(spark, root)))


def current_menu(spark: SparkSession, root: str) -> DataFrame:
    docs = _history_sources(spark, root)
    return history.current_menu(history.product_history(docs), history.restaurant_history(docs))


def sales_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    lines = decode.chosen_lines(decode.event_lines(w.stg_bonus_events))
    return history.sales_at_order_time(lines, w.stg_orders, history.product_history(w.src.read("restaurant_docs")))


def settlement_report_all_versions(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    docs = w.src.read("restaurant_docs")
    lines = decode.chosen_lines(decode.event_lines(w.stg_bonus_events))
    rep = history.settlement_all_versions(lines, w.dm_orders, history.product_history(docs), history.restaurant_history(docs))
    return rep.rows.select(*reports.SETTLEMENT_COLUMNS)


def courier_name_history(spark: SparkSession, root: str) -> DataFrame:
    return history.courier_name_history(Sources(spark, root).read("courier_feed"))


# ---------------------------------------------------------------- analyses
def order_status_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_status_daily(FirstLoad(spark, root).stg_orders)


def order_fulfilment_time(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    return analytics.order_fulfilment_time(w.stg_orders, w.stg_deliveries)


def top_dishes_monthly(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    return analytics.top_dishes_monthly(w.fct_product_sales, w.dm_orders)


def bonus_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.bonus_balance_daily(FirstLoad(spark, root).stg_bonus_events)


def user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    return analytics.user_order_summary(w.stg_orders, w.src.read("user_docs", "object_id"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohort_retention(FirstLoad(spark, root).stg_orders)


def rating_distribution_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rating_distribution_monthly(FirstLoad(spark, root).stg_deliveries)


def cooking_time_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cooking_time_by_restaurant(FirstLoad(spark, root).stg_orders)


def courier_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.courier_daily_activity(FirstLoad(spark, root).dm_deliveries)


def settlement_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.settlement_monthly_rollup(settlement_report(spark, root))


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    return analytics.settlement_reconciliation(
        reports.settlement_lines(w.fct_product_sales, w.dm_orders, w.dm_restaurants, w.dm_products)
    )


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_users_daily(FirstLoad(spark, root).stg_orders)


def approx_delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    return analytics.approx_delivery_time_quantiles(w.stg_orders, w.stg_deliveries)


def approx_top_dishes(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    return analytics.approx_top_dishes(decode.chosen_lines(decode.event_lines(w.stg_bonus_events)))


# ---------------------------------------------------------------- checks and profiles
def _staged(w: FirstLoad) -> dict[str, DataFrame]:
    return {
        "stg_users": w.stg_users,
        "stg_restaurants": w.stg_restaurants,
        "stg_orders": w.stg_orders,
        "stg_couriers": w.stg_couriers,
        "stg_deliveries": w.stg_deliveries,
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.not_null(_staged(FirstLoad(spark, root)))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    return checks.ranges(w.stg_bonus_events, w.stg_bonus_ranks, w.stg_restaurants, w.stg_orders, w.stg_deliveries)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    w = FirstLoad(spark, root)
    docs = {t: w.src.read(t, "object_id", "update_ts", "payload") for t in ("user_docs", "restaurant_docs", "order_docs")}
    return checks.unique(w.stg_bonus_events, w.stg_restaurants, docs)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.foreign_keys(FirstLoad(spark, root).src)


def check_payloads(spark: SparkSession, root: str) -> DataFrame:
    return checks.payloads(FirstLoad(spark, root).src)


# ---------------------------------------------------------------- stored runs
def load_cursors(spark: SparkSession, root: str) -> DataFrame:
    return runs.first_load_cursors(spark, root)


def staging_two_batches(spark: SparkSession, root: str) -> DataFrame:
    return runs.staging_two_batches(spark, root)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    return runs.refresh_and_rerun(spark, root)


def warehouse_init(spark: SparkSession, root: str) -> DataFrame:
    return runs.init_warehouse(spark, root)


def warehouse_replay_batches(spark: SparkSession, root: str) -> DataFrame:
    return runs.replayed_settlement(spark, root)


def settlement_drift(spark: SparkSession, root: str) -> DataFrame:
    return runs.settlement_drift(spark, root)


# ---------------------------------------------------------------- streams
def _stream_of(spark: SparkSession, root: str, name: str):
    return ingest.table_stream(spark, root, name)


def stream_ingest_outbox(spark: SparkSession, root: str) -> DataFrame:
    store = runs.new_store(spark, "stream-outbox")
    ingest.ingest_outbox(store, _stream_of(spark, root, "bonus_outbox"), f"{store.root}/_streams/outbox").awaitTermination()
    return store.read("stg_bonus_events")


def stream_ingest_documents(spark: SparkSession, root: str) -> DataFrame:
    store = runs.new_store(spark, "stream-documents")
    out = None
    for table, source in stg.DOCUMENT_SOURCES.items():
        q = ingest.ingest_documents(store, table, _stream_of(spark, root, source), f"{store.root}/_streams/{table}")
        q.awaitTermination()
    for table, source in stg.DOCUMENT_SOURCES.items():
        df = store.read(table).select(F.lit(source).alias("source"), "object_id", "object_value", "update_ts")
        out = df if out is None else out.unionByName(df)
    return out


def stream_ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    store = runs.new_store(spark, "stream-deliveries")
    ingest.ingest_deliveries(store, _stream_of(spark, root, "delivery_feed"), f"{store.root}/_streams/deliveries").awaitTermination()
    return store.read("stg_deliveries")


def stream_courier_tips_hourly(spark: SparkSession, root: str) -> DataFrame:
    store = runs.new_store(spark, "stream-tips")
    ingest.maintain_tips_hourly(store, _stream_of(spark, root, "delivery_feed"), f"{store.root}/_streams/tips").awaitTermination()
    return ingest.tips_hourly(store)


def stream_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    store = runs.new_store(spark, "stream-refresh")
    stream = stream_refresh.source_streams(spark, root)
    stream_refresh.drive_refresh(store, stream, f"{store.root}/_streams/refresh", LEDGER_RUN_DATE).awaitTermination()
    return store.read("settlement_report")


def land_documents(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return stg.land_documents({t: src.read(t, "object_id", "update_ts", "payload") for t in ("user_docs", "restaurant_docs", "order_docs")})


def order_items_flat(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_items_flat(FirstLoad(spark, root).stg_orders)


# ---------------------------------------------------------------- loads that keep account of their records
def load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that a full load sets aside, with the job and the reason."""
    return runs.load_with_quarantine(spark, root)


def erase_customer(spark: SparkSession, root: str) -> DataFrame:
    """Records that lose their personal data when one customer is erased."""
    return runs.erased_records(spark, root, ERASED_CUSTOMER)


def sales_load_lookback(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact as daily runs load it that look back three days."""
    w = FirstLoad(spark, root)
    return lookback.sales_of_daily_runs(w.src.read("bonus_outbox"), current(w.dm_products), w.dm_orders).select(
        "product_id", "order_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant", "run_date"
    )


def sales_line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How many sales lines reach a settlement, and what stopped the others."""
    w = FirstLoad(spark, root)
    report = reports.settlement_report(w.fct_product_sales, w.dm_orders, w.dm_restaurants, w.dm_products)
    return reports.line_outcomes(decode.event_lines(w.stg_bonus_events), current(w.dm_products), w.dm_orders, report.rejected)


def settlement_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each restaurant's orders and reward by day and over the last seven days."""
    return reports.settlement_trend(settlement_report(spark, root))


# ---------------------------------------------------------------- loyalty and menus
def bonus_balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported bonus balances next to what the transactions give at that moment."""
    return loyalty.balances_against_transactions(Sources(spark, root).read("bonus_outbox"))


def loyalty_rank_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every loyalty user's rank in every month."""
    src = Sources(spark, root)
    return loyalty.rank_by_month(src.read("bonus_outbox"), src.read("bonus_users"), src.read("bonus_ranks"))


def rank_event_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rank events that name another rank than their rank id."""
    src = Sources(spark, root)
    return loyalty.misnamed_ranks(src.read("bonus_outbox"), src.read("bonus_ranks"))


def restaurant_menu_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dishes added, dropped and repriced from menu to menu."""
    return history.menu_changes(_history_sources(spark, root))
