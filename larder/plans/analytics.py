"""Operational analyses over the staged and dimensional data.

All are single-pass aggregations with map-side partial aggregation; ranking windows run on
already aggregated rows (one per dish of a restaurant-month), never on raw events.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.money import WIDE_MONEY
from larder.functions.time import read_ts, seconds_between
from larder.plans import decode
from larder.plans.reports import SETTLEMENT_MONEY

# A delivery taking longer than this many seconds from order placement counts as late.
LATE_DELIVERY_SECONDS = 3600
# Dishes kept per restaurant and month in the best-seller ranking.
TOP_DISHES = 5


def order_status_daily(stg_orders: DataFrame) -> DataFrame:
    """Orders per order date and upper-cased current status (blanks kept)."""
    o = decode.orders(stg_orders)
    return (
        o.where(F.col("order_ts").isNotNull() & F.col("final_status").isNotNull())
        .groupBy(F.to_date("order_ts").alias("order_date"), F.upper("final_status").alias("status"))
        .agg(F.count("*").alias("orders"))
    )


def delivery_pairs(stg_orders: DataFrame, stg_deliveries: DataFrame) -> DataFrame:
    """Each staged delivery with its staged order, when the order has a date and restaurant."""
    o = decode.orders(stg_orders).where(F.col("order_ts").isNotNull() & F.col("restaurant_id").isNotNull())
    d = decode.deliveries(stg_deliveries).select("delivery_id", "order_key", "courier_id", "delivery_ts")
    pairs = d.join(o.select("order_key", "restaurant_id", "order_ts"), "order_key")
    return pairs.withColumn("seconds", seconds_between(F.col("order_ts"), F.col("delivery_ts")))


def order_fulfilment_time(stg_orders: DataFrame, stg_deliveries: DataFrame) -> DataFrame:
    p = delivery_pairs(stg_orders, stg_deliveries)
    return p.groupBy(
        "restaurant_id", F.year("order_ts").alias("order_year"), F.month("order_ts").alias("order_month")
    ).agg(
        F.count("*").alias("deliveries"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg((F.col("seconds") > F.lit(LATE_DELIVERY_SECONDS)).cast("double")).alias("late_share"),
    )


def top_dishes_monthly(fct: DataFrame, dm_orders: DataFrame, k: int = TOP_DISHES) -> DataFrame:
    """Best-selling dishes per restaurant and month by charged revenue of closed orders."""
    o = dm_orders.where(decode.is_closed(F.col("order_status"))).select(
        "order_key", "restaurant_id", F.year("order_ts").alias("order_year"), F.month("order_ts").alias("order_month")
    )
    revenue = (
        fct.select("order_key", "product_id", "total_sum")
        .join(o, "order_key")
        .groupBy("restaurant_id", "order_year", "order_month", "product_id")
        .agg(F.sum("total_sum").cast(WIDE_MONEY).alias("revenue"))
    )
    w = Window.partitionBy("restaurant_id", "order_year", "order_month").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = revenue.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "restaurant_id", "order_year", "order_month", "rank", "product_id", "revenue"
    )


def bonus_balance_daily(stg_events: DataFrame) -> DataFrame:
    """Per loyalty user and day: bonus granted, spent and the running balance.

    Resent transactions count once (the latest event per order). Each event's amounts are
    the sums over its valid lines; the running balance is a per-user window over days.
    """
    v = J.parse(F.col("event_value"))
    tx = stg_events.where(F.col("event_type") == "bonus_transaction").select(
        "id", "event_ts", "event_value", J.text(v, "$.order_id").alias("order_key"),
        J.get(v, "$.user_id", "bigint").alias("user_id"), v.isNotNull().alias("_ok"),
    ).where("_ok")
    latest = tx.withColumn("_order", F.coalesce(F.col("order_key"), F.concat(F.lit("#"), F.col("id").cast("string"))))
    chosen = latest.groupBy("_order").agg(F.max(F.struct("event_ts", "id", "user_id", "event_value")).alias("_w")).select(
        "_w.event_ts", "_w.id", "_w.user_id", "_w.event_value"
    ).where(F.col("user_id").isNotNull())
    lines = decode.event_lines(chosen.select("id", "event_ts", "event_value"))
    valid = lines.where(F.col("reason").isNull()).groupBy("id").agg(
        F.sum("bonus_grant").alias("granted"), F.sum("bonus_payment").alias("spent")
    )
    per_event = chosen.join(valid, "id", "left").select(
        "user_id",
        F.to_date("event_ts").alias("day"),
        F.coalesce("granted", F.lit(0).cast("decimal(14,2)")).alias("granted"),
        F.coalesce("spent", F.lit(0).cast("decimal(14,2)")).alias("spent"),
    )
    daily = per_event.groupBy("user_id", "day").agg(F.sum("granted").alias("granted"), F.sum("spent").alias("spent"))
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "user_id",
        "day",
        F.col("granted").cast(WIDE_MONEY).alias("granted"),
        F.col("spent").cast(WIDE_MONEY).alias("spent"),
        F.sum(F.col("granted") - F.col("spent")).over(w).cast(WIDE_MONEY).alias("balance"),
    )


def user_order_summary(stg_orders: DataFrame, user_docs: DataFrame) -> DataFrame:
    o = decode.orders(stg_orders).where(decode.is_closed(F.col("final_status")) & F.col("user_id").isNotNull())
    s = o.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.min("order_ts").alias("first_order"),
        F.max("order_ts").alias("last_order"),
        F.coalesce(F.sum("payment"), F.lit(0)).cast(WIDE_MONEY).alias("paid"),
    )
    known = user_docs.select(F.col("object_id").alias("user_id")).distinct().withColumn("known_user", F.lit(True))
    return s.join(known, "user_id", "left").select(
        "user_id", "orders", "first_order", "last_order", "paid", F.coalesce("known_user", F.lit(False)).alias("known_user")
    )


def rating_distribution_monthly(stg_deliveries: DataFrame) -> DataFrame:
    """Counts of ratings 0 to 5 (JSON integers) and invalid ones, per courier and month."""
    v = J.parse(F.col("object_value"))
    rate = J.get(v, "$.rate", "int")
    valid = J.is_integer(v, "$.rate") & rate.between(0, 5)
    d = stg_deliveries.select(
        J.text(v, "$.courier_id").alias("courier_id"),
        F.year("delivery_ts").alias("delivery_year"),
        F.month("delivery_ts").alias("delivery_month"),
        F.when(valid, rate).alias("r"),
    )
    return d.groupBy("courier_id", "delivery_year", "delivery_month").agg(
        *[F.count(F.when(F.col("r") == i, 1)).alias(f"r{i}") for i in range(6)],
        F.count(F.when(F.col("r").isNull(), 1)).alias("invalid"),
    )


def _first_status_time(statuses, name: str):
    hit = F.filter(statuses, lambda s: J.text(s, "$.status") == F.lit(name))
    return read_ts(J.text(F.try_element_at(hit, F.lit(1)), "$.dttm"))


def cooking_time_by_restaurant(stg_orders: DataFrame) -> DataFrame:
    """Minutes from the first OPEN to the first DELIVERING status, per restaurant and month."""
    o = decode.orders(stg_orders)
    st = J.elements(F.col("v"), "$.statuses")
    t = o.select(
        "restaurant_id", _first_status_time(st, "OPEN").alias("open_ts"), _first_status_time(st, "DELIVERING").alias("out_ts")
    ).where(F.col("open_ts").isNotNull() & F.col("out_ts").isNotNull() & F.col("restaurant_id").isNotNull())
    t = t.withColumn("minutes", seconds_between(F.col("open_ts"), F.col("out_ts")) / F.lit(60.0))
    return t.groupBy("restaurant_id", F.year("open_ts").alias("year"), F.month("open_ts").alias("month")).agg(
        F.count("*").alias("orders"),
        F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def courier_daily_activity(dm_deliveries: DataFrame) -> DataFrame:
    per_order = dm_deliveries.groupBy("courier_id", F.to_date("delivery_ts").alias("delivery_date"), "order_key").agg(
        F.count("*").alias("n"), F.sum(F.col("rate").cast("long")).alias("rate_sum"), F.sum("tip_sum").alias("tips")
    )
    g = per_order.groupBy("courier_id", "delivery_date").agg(
        F.sum("n").alias("deliveries"),
        F.count("*").alias("orders"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("tips").alias("tips"),
    )
    return g.select(
        "courier_id",
        "delivery_date",
        "deliveries",
        "orders",
        (F.col("rate_sum") / F.col("deliveries")).cast("double").alias("rate_avg"),
        F.col("tips").cast(WIDE_MONEY).alias("tips"),
    )


def settlement_monthly_rollup(settlement: DataFrame) -> DataFrame:
    """Restaurant-month totals plus all-restaurant month totals (restaurant_id NULL)."""
    s = settlement.select(
        "restaurant_id",
        F.year("settlement_date").alias("settlement_year"),
        F.month("settlement_date").alias("settlement_month"),
        "orders_count",
        *SETTLEMENT_MONEY,
    )
    aggs = [
        F.count("*").cast("int").alias("days"),
        F.sum("orders_count").cast("long").alias("orders_count"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in SETTLEMENT_MONEY],
    ]
    out = s.groupingSets(
        [["restaurant_id", "settlement_year", "settlement_month"], ["settlement_year", "settlement_month"]],
        "restaurant_id",
        "settlement_year",
        "settlement_month",
    ).agg(*aggs)
    return out.select("restaurant_id", "settlement_year", "settlement_month", "days", "orders_count", *SETTLEMENT_MONEY)


def settlement_reconciliation(lines: DataFrame) -> DataFrame:
    """Catalogue-priced total against the charged total over the settlement's fact rows."""
    g = lines.groupBy("restaurant_id", "settlement_date").agg(
        F.sum(F.col("product_price") * F.col("count")).alias("catalogue_total"),
        F.sum("total_sum").alias("charged_total"),
    )
    return g.select(
        "restaurant_id",
        "settlement_date",
        F.col("catalogue_total").cast(WIDE_MONEY).alias("catalogue_total"),
        F.col("charged_total").cast(WIDE_MONEY).alias("charged_total"),
        (F.col("catalogue_total") - F.col("charged_total")).cast(WIDE_MONEY).alias("difference"),
    )


def approx_distinct_users_daily(stg_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per restaurant and day estimated with a HyperLogLog sketch.

    The sketch is merged across partitions, so the whole history is one cheap pass. It grows with
    the customers it has seen, so the many small groups cost little. The estimate, with relative
    standard error ``rsd`` at most, is capped by the exact order count, which it can never truly exceed.
    """
    size = ceil(2 * log2(1.04 / rsd))  # the sketch has two to the power of this registers at most
    o = decode.orders(stg_orders).where(
        decode.is_closed(F.col("final_status"))
        & F.col("user_id").isNotNull()
        & F.col("restaurant_id").isNotNull()
        & F.col("order_ts").isNotNull()
    )
    g = o.groupBy("restaurant_id", F.to_date("order_ts").alias("order_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("user_id"), size)).alias("users"), F.count("*").alias("orders")
    )
    return g.select("restaurant_id", "order_date", F.least("users", "orders").alias("users"), "orders")


def approx_delivery_time_quantiles(stg_orders: DataFrame, stg_deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of delivery seconds per courier and month from a mergeable sketch.

    ``percentile_approx`` keeps a bounded-size quantile summary per group (rank error at most
    n / accuracy), so no group is ever sorted whole.
    """
    p = delivery_pairs(stg_orders, stg_deliveries)
    g = p.groupBy("courier_id", F.year("delivery_ts").alias("year"), F.month("delivery_ts").alias("month")).agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("courier_id", "year", "month", "deliveries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_dishes(chosen_lines: DataFrame, share: str = "0.001") -> DataFrame:
    """Dishes selling more than ``share`` of all quantity.

    Quantities are summed per product with map-side partial aggregation (exact, so every
    estimate error bound holds trivially); the grand total is a one-row aggregate of that
    small per-product result, joined back on a constant key.
    """
    per_product = chosen_lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("quantity"))
    total = per_product.agg(F.sum("quantity").alias("_n")).withColumn("_k", F.lit(1))
    j = per_product.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.where(F.col("quantity").cast("decimal(38,6)") >= F.col("_n").cast("decimal(38,6)") * F.lit(Decimal(share))).select(
        "product_id", "quantity"
    )


def order_items_flat(stg_orders: DataFrame) -> DataFrame:
    """One row per ordered dish of each order's latest version, with exact line totals."""
    o = decode.orders(stg_orders)
    items = o.select("order_key", F.posexplode(J.elements(F.col("v"), "$.order_items")).alias("item_index", "e"))
    e = F.col("e")
    price = F.when(J.is_number(e, "$.price"), J.get(e, "$.price", "decimal(14,2)"))
    qty = F.when(J.is_number(e, "$.quantity"), J.get(e, "$.quantity", "int"))
    return items.select(
        "order_key",
        F.col("item_index").cast("int").alias("item_index"),
        J.text(e, "$.id").alias("product_id"),
        J.get(e, "$.name", "string").alias("product_name"),
        price.alias("price"),
        qty.alias("quantity"),
        (price * qty).cast(WIDE_MONEY).alias("line_total"),
    )


def customer_cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """How many customers of each starting month order again in later months.

    A customer's cohort is the month of their first closed order with a readable date. Orders are counted per customer
    and month first, so the windows see a row for each month of a customer and of a cohort, never single orders.
    """
    o = decode.orders(stg_orders).where(decode.is_closed(F.col("final_status")) & F.col("user_id").isNotNull() & F.col("order_ts").isNotNull())
    months = o.groupBy("user_id", (F.year("order_ts") * 12 + F.month("order_ts") - 1).alias("month")).agg(F.count("*").alias("orders"))
    months = months.withColumn("start", F.min("month").over(Window.partitionBy("user_id")))
    cohorts = months.groupBy("start", (F.col("month") - F.col("start")).alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders")
    )
    # Every customer ordered in the first month of their cohort, so that month's count is its size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("start"))
    return cohorts.withColumn("cohort_size", size).select(
        F.floor(F.col("start") / 12).cast("int").alias("cohort_year"),
        (F.col("start") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "customers",
        "orders",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )
