"""Payout reports: daily restaurant settlement and monthly courier ledger.

Both aggregate in two steps: first per order (which collapses the sales-line fan-out and
makes the distinct order count a plain count), then per report row. Both steps aggregate
partially on the map side, so a restaurant or courier holding a large share of the rows is
combined before the shuffle instead of landing whole in one task. All arithmetic is exact
DECIMAL; each output value is rounded half up to cents once, at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import MONEY, WIDE_MONEY, dec, ratio_half_up
from larder.functions.time import literal, month_bounds_before
from larder.operators.lookup import holds_at
from larder.plans.decode import is_closed
from larder.plans.dimensions import current
from larder.schemas import conform

SETTLEMENT_MONEY = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)
SETTLEMENT_COLUMNS = ("restaurant_id", "restaurant_name", "settlement_date", "orders_count") + SETTLEMENT_MONEY

LEDGER_COLUMNS = (
    "courier_id",
    "courier_name",
    "settlement_year",
    "settlement_month",
    "orders_count",
    "orders_total_sum",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)

# Share of an order's charged amount kept as the processing fee.
FEE_RATE = "0.25"
# Share of tips paid out to the courier.
TIP_SHARE = "0.95"
# Courier payout tiers by mean rating: (mean below, share of the amount, minimum per row).
LEDGER_TIERS = (("4", "0.05", "100"), ("4.5", "0.07", "150"), ("4.9", "0.08", "175"), (None, "0.10", "200"))


@dataclass(frozen=True)
class Report:
    rows: DataFrame
    rejected: DataFrame


def as_it_is(rows: DataFrame) -> DataFrame:
    return rows


def holding(sides: Sequence[str]) -> tuple[Column, Column]:
    """From which run on, and before which (null: for good), joined rows of all ``sides`` hold together."""
    return F.greatest(*[f"{s}_since" for s in sides]), F.least(*[f"{s}_until" for s in sides])


def _period(rows: DataFrame, side: str) -> list[Column]:
    """The run columns of a table that keeps the rows of many runs, named after its ``side`` of a join."""
    return [F.col(c).alias(f"{side}_{c}") for c in ("since", "until") if c in rows.columns]


def settlement_lines(
    facts: DataFrame, dm_orders: DataFrame, dm_restaurants: DataFrame, dm_products: DataFrame
) -> DataFrame:
    """Facts of closed orders whose restaurant and product versions are both still open.

    Each row carries the order's restaurant (natural id and current name), the order date and
    the current catalogue price. The order date comes from the order's own instant, which the
    time dimension holds by construction, so no join with it is needed. Tables with the rows of many runs add theirs, for
    :func:`holding`.
    """
    p = current(dm_products).select(F.col("id").alias("product_ref"), "product_price", *_period(dm_products, "product"))
    o = dm_orders.where(is_closed(F.col("order_status"))).select(
        F.col("id").alias("order_ref"), "order_key", "restaurant_ref", F.to_date("order_ts").alias("settlement_date"),
        *_period(dm_orders, "order"),
    )
    r = current(dm_restaurants).select(F.col("id").alias("restaurant_ref"), "restaurant_id", "restaurant_name", *_period(dm_restaurants, "restaurant"))
    f = facts.select("order_ref", "product_ref", "count", "total_sum", "bonus_payment", "bonus_grant", *_period(facts, "fact"))
    return f.join(p, "product_ref").join(o, "order_ref").join(r, "restaurant_ref")


def settlement_sums(lines: DataFrame, catalogue_price: Column, keys=("restaurant_id", "settlement_date")) -> DataFrame:
    """Exact, unrounded settlement sums per ``keys`` (first per order, then per row)."""
    keys = list(keys)
    fee = F.col("total_sum") * dec(FEE_RATE)
    per_order = lines.groupBy(*keys, "order_key").agg(
        F.sum(catalogue_price * F.col("count")).alias("total"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
        F.sum(fee).alias("fee"),
        F.sum(F.col("total_sum") - fee - F.col("bonus_payment")).alias("reward"),
    )
    return per_order.groupBy(*keys).agg(
        F.count("*").cast("int").alias("orders_count"),
        F.sum("total").alias("orders_total_sum"),
        F.sum("bonus_payment").alias("orders_bonus_payment_sum"),
        F.sum("bonus_grant").alias("orders_bonus_granted_sum"),
        F.sum("fee").alias("order_processing_fee"),
        F.sum("reward").alias("restaurant_reward_sum"),
    )


def finish_settlement(sums: DataFrame, names: DataFrame | None = None, keep: Callable[[DataFrame], DataFrame] = as_it_is, extra: Sequence[str] = ()) -> Report:
    """Round to cents, attach the restaurant name and reject rows with a negative amount; ``keep`` may hold the rows."""
    if names is not None:
        sums = sums.join(names, "restaurant_id")
    out = sums.select(
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        "orders_count",
        *[F.col(c).cast(MONEY).alias(c) for c in SETTLEMENT_MONEY],
        *extra,
    )
    out, negative = keep(out), F.lit(False)
    for c in SETTLEMENT_MONEY:
        negative = negative | (F.col(c) < 0)
    return Report(out.where(~negative), out.where(negative).withColumn("reason", F.lit("negative_amount")))


def settlement_report(
    facts: DataFrame, dm_orders: DataFrame, dm_restaurants: DataFrame, dm_products: DataFrame, keep: Callable[[DataFrame], DataFrame] = as_it_is
) -> Report:
    """Daily amount owed to each restaurant, over all history.

    orders_total_sum prices lines at the current catalogue price; fee and reward use the
    charged amount, so the two need not reconcile.
    """
    lines = settlement_lines(facts, dm_orders, dm_restaurants, dm_products)
    sums = settlement_sums(lines, F.col("product_price"), ("restaurant_id", "restaurant_name", "settlement_date"))
    return finish_settlement(sums, keep=keep)


def ledger_base(
    dm_deliveries: DataFrame, dm_orders: DataFrame, dm_couriers: DataFrame, period: tuple[dt.date, dt.date] | None
) -> DataFrame:
    """Deliveries with their order (any status) and courier, optionally limited by order date."""
    o = dm_orders.select(F.col("id").alias("order_ref"), "order_key", "order_ts", *_period(dm_orders, "order"))
    if period is not None:
        # A half-open range on the column itself, so a stored table's Parquet scan can skip row groups.
        lo, hi = period
        start = dt.datetime.combine(lo, dt.time())
        end = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
        o = o.where((F.col("order_ts") >= literal(start)) & (F.col("order_ts") < literal(end)))
    c = dm_couriers.select(F.col("id").alias("courier_ref"), "courier_id", "courier_name", *_period(dm_couriers, "courier"))
    d = dm_deliveries.select("delivery_id", "order_ref", "courier_ref", "rate", "tip_sum", *_period(dm_deliveries, "delivery"))
    return d.join(o, "order_ref").join(c, "courier_ref")


def ledger_rows(base: DataFrame, facts: DataFrame, grain: str) -> DataFrame:
    """Rows to aggregate: per sales line (``line``) or per delivery with its order total (``order``).

    At line grain a delivery without lines gives one row with a NULL amount, which earns
    nothing; at order grain it gives one row with amount 0, which earns the tier minimum.
    Rows of ``base`` with their run in ``since`` meet the lines that facts of many runs held in it.
    """
    if grain == "line":
        f = facts.select("order_ref", F.col("total_sum").alias("amount"), *_period(facts, "fact"))
        if "since" not in facts.columns:
            return base.join(f, "order_ref", "left")
        f = f.withColumnRenamed("order_ref", "_order_ref")
        return base.join(f, (base["order_ref"] == f["_order_ref"]) & holds_at(base["since"], f["fact_since"], f["fact_until"]), "left")
    if grain == "order":
        per_order = facts.groupBy("order_ref").agg(F.sum("total_sum").alias("amount"))
        return base.join(per_order, "order_ref", "left").withColumn("amount", F.coalesce("amount", dec("0.00")))
    raise ValueError(f"unknown grain {grain!r}")


def _tier_pay(share: str, floor: str) -> Column:
    a = F.col("amount")
    return F.when(a.isNotNull(), F.greatest(a * dec(share), dec(floor)))


def _of_tier(values: list[str]) -> Column:
    """The value of the tier that the mean of ``rate_sum`` over ``rate_n`` falls in."""
    reached = F.when(F.lit(False), F.col(values[0]))
    for value, (bound, _, _) in zip(values, LEDGER_TIERS):
        if bound is None:
            return reached.otherwise(F.col(value))
        reached = reached.when(F.col("rate_sum") * 10 < F.col("rate_n") * int(float(bound) * 10), F.col(value))
    return reached


def ledger_aggregate(rows: DataFrame, keep: Callable[[DataFrame], DataFrame] = as_it_is, extra: Sequence[str] = ()) -> Report:
    """Monthly courier amounts with the tier picked by the unrounded mean rating.

    Each tier's per-row pay is summed in the same pass; the mean then picks one of the sums,
    so no second pass over the rows is needed. Tier bounds are compared on integers
    (10 * sum of ratings against bound * 10 * count), never on a rounded mean. ``extra`` columns join the key.
    """
    rows = rows.select(
        *extra,
        "courier_id",
        "courier_name",
        F.year("order_ts").alias("settlement_year"),
        F.month("order_ts").alias("settlement_month"),
        "order_key",
        "amount",
        "rate",
        "tip_sum",
        *[_tier_pay(s, fl).alias(f"_t{i}") for i, (_, s, fl) in enumerate(LEDGER_TIERS)],
    )
    keys = ["courier_id", "courier_name", "settlement_year", "settlement_month", *extra]
    tiers = [f"_t{i}" for i in range(len(LEDGER_TIERS))]
    per_order = rows.groupBy(*keys, "order_key").agg(
        F.sum("amount").alias("amount"),
        F.sum(F.col("rate").cast("long")).alias("rate_sum"),
        F.count("rate").alias("rate_n"),
        F.sum("tip_sum").alias("tips"),
        *[F.sum(t).alias(t) for t in tiers],
    )
    g = per_order.groupBy(*keys).agg(
        F.count("*").cast("int").alias("orders_count"),
        F.sum("amount").alias("total"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("rate_n").alias("rate_n"),
        F.sum("tips").alias("tips"),
        *[F.sum(t).alias(t) for t in tiers],
    )
    pick = _of_tier(tiers)
    out = g.select(
        *keys,
        "orders_count",
        F.col("total").cast(MONEY).alias("orders_total_sum"),
        ratio_half_up(F.col("rate_sum"), F.col("rate_n"), 2).cast("decimal(3,2)").alias("rate_avg"),
        (F.col("total") * dec(FEE_RATE)).cast(MONEY).alias("order_processing_fee"),
        pick.cast(MONEY).alias("courier_order_sum"),
        F.col("tips").cast(MONEY).alias("courier_tips_sum"),
        (pick + F.col("tips") * dec(TIP_SHARE)).cast(MONEY).alias("courier_reward_sum"),
    )
    out = keep(out)
    bad = (
        F.col("orders_total_sum").isNull()
        | F.col("courier_order_sum").isNull()
        | F.col("courier_reward_sum").isNull()
        | F.col("rate_avg").isNull()
        | (F.col("rate_avg") < F.lit(1))
    )
    return Report(out.where(~bad), out.where(bad).withColumn("reason", F.lit("null_sum_or_low_rating")))


def courier_ledger(
    dm_deliveries: DataFrame,
    dm_orders: DataFrame,
    dm_couriers: DataFrame,
    facts: DataFrame,
    run_date: dt.date | None,
    grain: str = "line",
    keep: Callable[[DataFrame], DataFrame] = as_it_is,
) -> Report:
    """Monthly amount owed to each courier for the month before ``run_date`` (all months if None)."""
    period = month_bounds_before(run_date) if run_date is not None else None
    base = ledger_base(dm_deliveries, dm_orders, dm_couriers, period)
    return ledger_aggregate(ledger_rows(base, facts, grain), keep)


def payout_statement(base: DataFrame, facts: DataFrame) -> DataFrame:
    """What each delivery added to its courier's month, next to the line-grain ledger row that it belongs to.

    Amounts are exact, so those of a month add up to the ledger's before that is rounded. Months that the ledger rejects
    are left out. Sales lines are summed per order before they meet deliveries.
    """
    keys = ["courier_id", "settlement_year", "settlement_month"]
    tiers = [f"_t{i}" for i in range(len(LEDGER_TIERS))]
    paid = facts.select("order_ref", F.col("total_sum").alias("amount")).groupBy("order_ref").agg(
        F.count("*").alias("lines"),
        F.sum("amount").alias("order_sum"),
        *[F.sum(_tier_pay(share, floor)).alias(t) for t, (_, share, floor) in zip(tiers, LEDGER_TIERS)],
    )
    rows = base.join(paid, "order_ref", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    rows = rows.withColumns({"settlement_year": F.year("order_ts"), "settlement_month": F.month("order_ts"), "times": F.greatest("lines", F.lit(1))})
    # A delivery's rating and tips count once for each line, or once without lines.
    months = rows.groupBy(*keys).agg(
        F.sum(F.col("rate") * F.col("times")).alias("rate_sum"), F.sum(F.when(F.col("rate").isNotNull(), F.col("times"))).alias("rate_n")
    )
    ledger = ledger_aggregate(ledger_rows(base, facts, "line")).rows
    ledger = ledger.select(*keys, "rate_avg", "courier_order_sum", "courier_tips_sum", "courier_reward_sum")
    delivery = F.coalesce(_of_tier(tiers), F.lit(0)).cast("decimal(24,4)")
    rows = rows.join(months.join(ledger, keys), keys).withColumns(
        {"delivery_sum": delivery, "tips_sum": (F.col("tip_sum") * F.col("times")).cast(WIDE_MONEY)}
    )
    return rows.select(
        "delivery_id",
        "order_key",
        *keys,
        "rate",
        F.col("lines").cast("int").alias("lines"),
        F.coalesce("order_sum", F.lit(0)).cast(WIDE_MONEY).alias("order_sum"),
        "delivery_sum",
        "tips_sum",
        (F.col("delivery_sum") + F.col("tips_sum") * dec(TIP_SHARE)).cast("decimal(24,4)").alias("reward_sum"),
        "rate_avg",
        "courier_order_sum",
        "courier_tips_sum",
        "courier_reward_sum",
    )


def settlement_trend(report: DataFrame, days: int = 7) -> DataFrame:
    """Each restaurant's orders and reward by day, with their sums over the last ``days`` calendar days.

    Days that the report lacks, from a restaurant's first day to the last day of all, are added to it with their key and
    name alone; their other columns take the defaults that the report's table declares.
    """
    last = report.agg(F.max("settlement_date").alias("last"))  # one row
    firsts = report.groupBy("restaurant_id").agg(F.min("settlement_date").alias("first"), F.max_by("restaurant_name", "settlement_date").alias("restaurant_name"))
    dates = firsts.join(F.broadcast(last)).select("restaurant_id", "restaurant_name", F.explode(F.sequence("first", "last")).alias("settlement_date"))
    added = dates.join(report.select("restaurant_id", "settlement_date"), ["restaurant_id", "settlement_date"], "left_anti")
    whole = conform(report, "settlement_report").unionByName(conform(added, "settlement_report"))
    window = Window.partitionBy("restaurant_id").orderBy(F.unix_date("settlement_date")).rangeBetween(1 - days, 0)
    return whole.select(
        "restaurant_id", "settlement_date", "orders_count", "restaurant_reward_sum",
        F.sum("orders_count").over(window).alias("orders_7d"), F.sum("restaurant_reward_sum").over(window).cast(WIDE_MONEY).alias("reward_7d"),
    )


def line_outcomes(lines: DataFrame, products_current: DataFrame, dm_orders: DataFrame, refused_days: DataFrame) -> DataFrame:
    """What became of every sales line that was sent, by month of its event: the first step that stopped it, or settled.

    ``lines`` are all lines with the reason that refuses them, if any; ``refused_days`` are the rows that the settlement
    report rejects.
    """
    orders = dm_orders.select("order_key", "order_status", "restaurant_id", F.to_date("order_ts").alias("settlement_date"))
    refused = refused_days.select("restaurant_id", "settlement_date", F.lit(True).alias("_refused"))
    found = lines.join(products_current.select("product_id", F.lit(True).alias("_product")), "product_id", "left").join(orders, "order_key", "left")
    missed = F.col("_product").isNull() | F.col("settlement_date").isNull()
    # Lines that can't win stand alone, so those without keys don't gather in one task.
    alone = F.when(F.col("reason").isNotNull() | missed, F.struct("id", "idx"))
    winner = F.max(F.struct("event_ts", "id")).over(Window.partitionBy("product_id", "order_key", alone))
    found = found.withColumn("_won", winner == F.struct("event_ts", "id")).join(refused, ["restaurant_id", "settlement_date"], "left")
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(missed, "missed")
        .when(~F.col("_won"), "replaced")
        .when(~F.coalesce(is_closed(F.col("order_status")), F.lit(False)), "not_closed")
        .when(F.col("_refused"), "refused")
        .otherwise("settled")
    )
    return found.groupBy(F.year("event_ts").alias("event_year"), F.month("event_ts").alias("event_month"), outcome.alias("outcome")).agg(
        F.count("*").alias("lines"), F.sum("amount").cast(WIDE_MONEY).alias("amount")
    )
