"""Dimensional layer: users, couriers, restaurants, products, timestamps, orders, deliveries.

Every builder returns the rows to load and, where records can be refused, the rejected
rows with a reason and the lookup misses. Loaded rows carry natural keys and surrogate ids;
foreign keys are stored as the surrogate ids of the referenced rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.time import open_end, time_text, year_in_range
from larder.operators.keys import surrogate_id
from larder.operators.lookup import Lookup, Resolved, resolve
from larder.plans import decode


# What the order dimension takes from a staged order.
ORDER_FIELDS = ("order_key", "user_id", "restaurant_id", "order_ts", "date_text", "final_status")


@dataclass(frozen=True)
class Checked:
    loaded: DataFrame
    rejected: DataFrame


def current(versioned: DataFrame) -> DataFrame:
    """Open rows of a versioned dimension."""
    return versioned.where(F.col("active_to") == open_end())


def users_dimension(stg_users: DataFrame, extra: tuple[str, ...] = ()) -> Checked:
    """One row per staged user with a present name and login, text kept as it is; ``extra`` columns are carried along."""
    u = decode.users(stg_users, extra)
    ok = F.col("has_name") & F.col("has_login")
    loaded = u.where(ok).select(surrogate_id("user_id").alias("id"), "user_id", "user_name", "user_login", *extra)
    rejected = u.where(~ok).select(
        F.col("user_id").alias("record_key"),
        F.when(~F.col("has_name"), F.lit("missing_name")).otherwise(F.lit("missing_login")).alias("reason"),
        *extra,
    )
    return Checked(loaded, rejected)


def couriers_dimension(stg_couriers: DataFrame, extra: tuple[str, ...] = ()) -> Checked:
    c = decode.couriers(stg_couriers, extra)
    loaded = c.where("has_name").select(surrogate_id("courier_id").alias("id"), "courier_id", "courier_name", *extra)
    rejected = c.where(~F.col("has_name")).select(F.col("courier_id").alias("record_key"), F.lit("missing_name").alias("reason"), *extra)
    return Checked(loaded, rejected)


def restaurant_changes(stg_restaurants: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged restaurants with a name, as versioned-dimension changes at their update_ts."""
    r = decode.restaurants(stg_restaurants, extra)
    return r.where("has_name").select("restaurant_id", "restaurant_name", F.col("update_ts").alias("active_from"), *extra)


def unnamed_restaurants(stg_restaurants: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    r = decode.restaurants(stg_restaurants, extra)
    return r.where(~F.col("has_name")).select(F.col("restaurant_id").alias("record_key"), F.lit("missing_name").alias("reason"), *extra)


def with_version_id(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(surrogate_id(key, "active_from").alias("id"), *rows.columns)


def restaurants_first_load(stg_restaurants: DataFrame) -> DataFrame:
    """Versioned restaurants on an empty dimension: one open row per named restaurant."""
    ch = restaurant_changes(stg_restaurants)
    return with_version_id(ch.withColumn("active_to", open_end()), "restaurant_id")


def menu_offers(restaurant_rows: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """One row per menu and product with what the menu offers, and in ``agree`` whether its valid entries say the same."""
    entries = decode.menu_entries(restaurant_rows, extra=extra)
    offer = F.when(F.col("valid"), F.struct("product_name", "product_price"))
    menus = entries.groupBy("restaurant_id", "update_ts", "product_id", *extra).agg(F.min(offer).alias("offer"), F.max(offer).alias("other"))
    return menus.withColumn("agree", F.coalesce(F.col("offer") == F.col("other"), F.lit(False)))


def product_entries(stg_restaurants: DataFrame, restaurants_current: DataFrame, per: tuple[str, ...] = ()) -> Checked:
    """Products on the menus of staged restaurants that have an open dimension row.

    An entry whose price is absent, not a JSON number or negative is refused. A product listed several times on one menu
    counts once if name and price agree, else the menu doesn't offer it. If several menus offer a product, the one with
    the greatest ``update_ts`` gives its row (ties: the greatest restaurant id), so each product has one current row.
    Columns named in ``per`` join the keys of restaurants and products.
    """
    r = decode.restaurants(stg_restaurants, per).join(
        restaurants_current.select("restaurant_id", F.col("id").alias("restaurant_ref"), *per), ["restaurant_id", *per]
    )
    menus = menu_offers(r, ("restaurant_ref", *per))
    refused = menus.where("not agree").select(
        F.concat_ws("/", "restaurant_id", F.coalesce("product_id", F.lit(""))).alias("record_key"),
        F.when(F.col("offer").isNull(), F.lit("invalid_price")).otherwise(F.lit("conflicting_entries")).alias("reason"),
        *per,
    )
    latest = menus.where("agree").groupBy("product_id", *per).agg(F.max(F.struct("update_ts", "restaurant_id", "restaurant_ref", "offer")).alias("m"))
    loaded = latest.select(
        "product_id",
        "m.restaurant_id",
        "m.restaurant_ref",
        "m.offer.product_name",
        "m.offer.product_price",
        F.col("m.update_ts").alias("active_from"),
        open_end().alias("active_to"),
        *per,
    )
    return Checked(with_version_id(loaded, "product_id"), refused)


def instants(stg_orders: DataFrame | None, stg_deliveries: DataFrame | None) -> DataFrame:
    """Observed instants: order dates (any status) and delivery times (either side may be None)."""
    parts = []
    if stg_orders is not None:
        parts.append(decode.orders(stg_orders).select(F.col("order_ts").alias("ts")))
    if stg_deliveries is not None:
        parts.append(stg_deliveries.select(F.col("delivery_ts").alias("ts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("ts").isNotNull())


def timestamps_dimension(instant_rows: DataFrame, extra: tuple[str, ...] = ()) -> Checked:
    """One row per distinct instant with calendar parts; years outside 2022-2499 rejected."""
    ts = instant_rows.select("ts", *extra).distinct()
    t = F.col("ts")
    loaded = ts.where(year_in_range(t)).select(
        surrogate_id("ts").alias("id"),
        "ts",
        F.year(t).cast("smallint").alias("year"),
        F.month(t).cast("smallint").alias("month"),
        F.dayofmonth(t).cast("smallint").alias("day"),
        time_text(t).alias("time"),
        F.to_date(t).alias("date"),
        *extra,
    )
    rejected = ts.where(~year_in_range(t)).select(F.col("ts").cast("string").alias("record_key"), F.lit("year_out_of_range").alias("reason"))
    return Checked(loaded, rejected)


def orders_dimension(
    stg_orders: DataFrame, dm_users: DataFrame, restaurants_current: DataFrame, dm_timestamps: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None
) -> Resolved:
    """Staged orders with user, open restaurant version and order instant resolved.

    ``restaurant`` may be an object or a JSON string holding one. The order status is kept
    unchanged. Loaded rows hold natural values and the surrogate references.
    """
    o = decode.orders(stg_orders).select(*ORDER_FIELDS)
    return resolve_orders(o, dm_users, restaurants_current, dm_timestamps, keep)


def resolve_orders(
    orders: DataFrame,
    dm_users: DataFrame,
    restaurants_current: DataFrame,
    dm_timestamps: DataFrame,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    at: str | None = None,
) -> Resolved:
    """Decoded orders resolved to what they refer to; ``at`` names the column with each one's run, if there are many."""
    res = resolve(
        orders,
        "dm_orders",
        "order_key",
        [
            Lookup("user", "user_id", dm_users, "user_id", "user_ref"),
            Lookup("restaurant", "restaurant_id", restaurants_current, "restaurant_id", "restaurant_ref"),
            Lookup("timestamp", "order_ts", dm_timestamps, "ts", "timestamp_ref", ref_value="date_text"),
        ],
        keep,
        at,
    )
    loaded = res.loaded.select(
        surrogate_id("order_key").alias("id"),
        "order_key",
        "user_id",
        "restaurant_id",
        "order_ts",
        F.col("final_status").alias("order_status"),
        "user_ref",
        "restaurant_ref",
        "timestamp_ref",
        *([at] if at else []),
    )
    return Resolved(loaded, res.misses)


def deliveries_dimension(
    stg_deliveries: DataFrame,
    dm_orders: DataFrame,
    dm_couriers: DataFrame,
    dm_timestamps: DataFrame,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    at: str | None = None,
) -> tuple[Resolved, DataFrame]:
    """Staged deliveries with order, courier and instant resolved; invalid rate or tip rejected.

    Rejected deliveries are not lookup misses. Returns (resolved, rejected). ``at`` names the column with each delivery's
    run, if there are many.
    """
    run = (at,) if at else ()
    d = decode.deliveries(stg_deliveries, run).drop("v")
    if keep and at:
        d = keep(d)
    rejected = d.where(F.col("reject_reason").isNotNull()).select(
        F.col("delivery_id").alias("record_key"), F.col("reject_reason").alias("reason"), *run
    )
    valid = d.where(F.col("reject_reason").isNull()).drop("reject_reason")
    res = resolve(
        valid,
        "dm_deliveries",
        "delivery_id",
        [
            Lookup("order", "order_key", dm_orders, "order_key", "order_ref"),
            Lookup("courier", "courier_id", dm_couriers, "courier_id", "courier_ref"),
            Lookup("timestamp", "delivery_ts", dm_timestamps, "ts", "timestamp_ref"),
        ],
        keep,
        at,
    )
    loaded = res.loaded.select(
        "delivery_id", "order_key", "courier_id", "delivery_ts", "address", "rate", "tip_sum",
        "order_ref", "courier_ref", "timestamp_ref", *run,
    )
    return Resolved(loaded, res.misses), rejected

