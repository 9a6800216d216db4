"""Typed views of staged documents and feed items.

Each staged body is parsed once into a VARIANT and the fields a job needs are read from it.
Values keep their JSON type information, so validity rules (an integer quantity, a numeric
price) are plain column predicates and stay in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.money import MONEY
from larder.functions.time import read_ts

def body(staged: DataFrame):
    """The parsed body of staged rows: the carried variant ``v`` when present, else parsed text."""
    return F.col("v") if "v" in staged.columns else J.parse(F.col("object_value"))


# Money fields of a loyalty transaction line.
LINE_MONEY_FIELDS = ("price", "product_cost", "bonus_payment", "bonus_grant")


def users(stg_users: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    v = body(stg_users)
    return stg_users.select(
        F.col("object_id").alias("user_id"),
        J.get(v, "$.name", "string").alias("user_name"),
        J.get(v, "$.login", "string").alias("user_login"),
        J.is_present(v, "$.name").alias("has_name"),
        J.is_present(v, "$.login").alias("has_login"),
        "update_ts",
        *extra,
    )


def restaurants(stg_restaurants: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    v = body(stg_restaurants)
    return stg_restaurants.select(
        F.col("object_id").alias("restaurant_id"),
        J.get(v, "$.name", "string").alias("restaurant_name"),
        J.is_present(v, "$.name").alias("has_name"),
        "update_ts",
        v.alias("v"),
        *extra,
    )


def menu_entries(restaurant_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per menu element of each restaurant row (columns restaurant_id, update_ts, v).

    ``valid`` is false when the price is absent, not a JSON number, or negative. ``extra``
    columns of the restaurant row are carried along.
    """
    exploded = restaurant_rows.select(
        "restaurant_id", "update_ts", *extra, F.posexplode(J.elements(F.col("v"), "$.menu")).alias("idx", "e")
    )
    e = F.col("e")
    price = J.get(e, "$.price", MONEY)
    return exploded.select(
        "restaurant_id",
        "update_ts",
        *extra,
        "idx",
        J.text(e, "$._id").alias("product_id"),
        J.get(e, "$.name", "string").alias("product_name"),
        F.when(J.is_number(e, "$.price"), price).alias("product_price"),
        (J.is_number(e, "$.price") & price.isNotNull() & (price >= F.lit(0))).alias("valid"),
        J.compact_value(J.field(e, "$.price")).alias("price_text"),
        J.is_number(e, "$.price").alias("price_is_number"),
    )


def orders(stg_orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    v = body(stg_orders)
    date_text = J.text(v, "$.date")
    return stg_orders.select(
        F.col("object_id").alias("order_key"),
        J.text(v, "$.user.id").alias("user_id"),
        J.nested_text(v, "$.restaurant", "id").alias("restaurant_id"),
        date_text.alias("date_text"),
        read_ts(date_text).alias("order_ts"),
        J.get(v, "$.final_status", "string").alias("final_status"),
        F.when(J.is_number(v, "$.cost"), J.get(v, "$.cost", MONEY)).alias("cost"),
        F.when(J.is_number(v, "$.payment"), J.get(v, "$.payment", MONEY)).alias("payment"),
        F.when(J.is_number(v, "$.bonus_payment"), J.get(v, "$.bonus_payment", MONEY)).alias("bonus_payment"),
        "update_ts",
        v.alias("v"),
        *extra,
    )


def is_closed(status):
    """Closed orders: status upper-cased equals CLOSED; blanks are not trimmed."""
    return F.upper(status) == F.lit("CLOSED")


def couriers(stg_couriers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    v = J.parse(F.col("object_value"))
    return stg_couriers.select(
        F.col("object_id").alias("courier_id"),
        J.get(v, "$.name", "string").alias("courier_name"),
        J.is_present(v, "$.name").alias("has_name"),
        "processed_ts",
        *extra,
    )


def deliveries(stg_deliveries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged deliveries with typed fields and the validity of rate and tip."""
    stg_deliveries = stg_deliveries.select("object_id", "delivery_ts", body(stg_deliveries).alias("v"), *extra)
    v = F.col("v")
    rate = J.get(v, "$.rate", "smallint")
    tip = J.get(v, "$.tip_sum", MONEY)
    rate_ok = J.is_integer(v, "$.rate") & rate.isNotNull() & rate.between(0, 5)
    tip_ok = J.is_number(v, "$.tip_sum") & tip.isNotNull() & (tip >= F.lit(0))
    return stg_deliveries.select(
        F.col("object_id").alias("delivery_id"),
        J.text(v, "$.order_id").alias("order_key"),
        J.text(v, "$.courier_id").alias("courier_id"),
        J.get(v, "$.address", "string").alias("address"),
        "delivery_ts",
        F.when(rate_ok, rate).alias("rate"),
        F.when(tip_ok, tip).alias("tip_sum"),
        F.when(~rate_ok, F.lit("invalid_rate")).when(~tip_ok, F.lit("invalid_tip_sum")).alias("reject_reason"),
        v.alias("v"),
        *extra,
    )


def unreadable_events(stg_events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Events whose body isn't valid JSON, as refused records."""
    return stg_events.where(J.parse(F.col("event_value")).isNull()).select(
        F.col("id").cast("string").alias("record_key"), F.lit("body_not_json").alias("reason"), *extra
    )


def event_lines(stg_events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every ``product_payments`` element of every staged event, with validity.

    ``amount`` is what a line costs however invalid it is, 0 if that isn't a number; ``extra`` columns of the event are
    carried along.

    Bodies that do not parse and missing or empty arrays give no lines. ``reason`` names the
    first rule a line breaks: quantity not a JSON integer, a money field not a JSON number,
    or the product listed more than once in the same event. Valid lines carry exact values.
    """
    # Parse once into a column; the projection below reads it several times.
    parsed = stg_events.select("id", "event_ts", *extra, J.parse(F.col("event_value")).alias("_v"))
    v = F.col("_v")
    arr = J.elements(v, "$.product_payments")
    ev = parsed.select(
        "id",
        "event_ts",
        *extra,
        J.text(v, "$.order_id").alias("order_key"),
        J.get(v, "$.user_id", "bigint").alias("user_id"),
        F.transform(arr, lambda x: J.text(x, "$.product_id")).alias("_pids"),
        F.posexplode(arr).alias("idx", "e"),
    )
    e = F.col("e")
    values = {f: J.get(e, f"$.{f}", MONEY) for f in LINE_MONEY_FIELDS}
    money_ok = F.lit(True)
    for f in LINE_MONEY_FIELDS:
        money_ok = money_ok & J.is_number(e, f"$.{f}") & values[f].isNotNull()
    qty = J.get(e, "$.quantity", "int")
    qty_ok = J.is_integer(e, "$.quantity") & qty.isNotNull()
    product_id = J.text(e, "$.product_id")
    # Repeats are counted inside the event's own array: no shuffle is needed.
    repeats = F.size(F.filter(F.col("_pids"), lambda x: x.eqNullSafe(product_id)))
    reason = (
        F.when(~qty_ok, F.lit("quantity_not_integer"))
        .when(~money_ok, F.lit("money_not_number"))
        .when(repeats > 1, F.lit("product_repeated_in_event"))
    )
    cost = F.when(J.is_number(e, "$.product_cost"), values["product_cost"])
    lines = ev.select(
        "id",
        "event_ts",
        *extra,
        "order_key",
        "user_id",
        "idx",
        product_id.alias("product_id"),
        F.when(qty_ok, qty).alias("quantity"),
        *[F.when(money_ok, values[f]).alias(f) for f in LINE_MONEY_FIELDS],
        F.coalesce(cost, F.lit(0).cast(MONEY)).alias("amount"),
        reason.alias("reason"),
    )
    return lines


def chosen_lines(lines: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines, one per (product, order): the event with the greatest event_ts, then id. Columns named in ``per`` join the key."""
    valid = lines.where(F.col("reason").isNull()).drop("reason", "amount")
    cols = ["event_ts", "id"] + [c for c in valid.columns if c not in ("event_ts", "id", "product_id", "order_key", *per)]
    best = valid.groupBy("product_id", "order_key", *per).agg(F.max(F.struct(*cols)).alias("_w"))
    return best.select("product_id", "order_key", *per, *[F.col(f"_w.{c}").alias(c) for c in cols])
