"""Versioned history rebuilt by replaying every exported document version.

The staging tables keep only the latest document per key, so a dimension loaded from them
sees at most one change per run. Replaying all exported versions in update order gives the
full history at once: one row per version, with inclusive ``[active_from, active_to]``
ranges that meet one microsecond apart and an open end of 2099-12-31.

Windows here are per restaurant or per product and hold one row per version, so their size
is bounded by the number of versions of one key, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.time import literal, minus_one_microsecond, open_end
from larder.operators.dedup import latest_per_key
from larder.operators.keys import surrogate_id
from larder.plans import decode
from larder.plans.reports import Report, finish_settlement, settlement_sums

# Instant at which restaurant names are reported by ``names_as_of``.
NAMES_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0)


def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """One version per (restaurant, update_ts): the latest export, then the greatest payload.

    ``opens`` marks versions that open a new history row: the first named version of a
    restaurant and every version whose name differs from the previous named version.
    Versions without a name are dropped.
    """
    rows = restaurant_docs.select("object_id", "update_ts", "exported_at", "payload")
    best = latest_per_key(rows, ["object_id", "update_ts"], ["exported_at", "payload"])
    v = J.parse(F.col("payload"))
    named = best.select(
        F.col("object_id").alias("restaurant_id"),
        "update_ts",
        J.get(v, "$.name", "string").alias("restaurant_name"),
        J.is_present(v, "$.name").alias("has_name"),
        v.alias("v"),
    ).where("has_name")
    w = Window.partitionBy("restaurant_id").orderBy("update_ts")
    prev = F.lag("restaurant_name").over(w)
    return named.withColumn("opens", prev.isNull() | (prev != F.col("restaurant_name"))).drop("has_name")


def _close_ranges(opened: DataFrame, key: str) -> DataFrame:
    """Set ``active_to`` to one microsecond before the next opened row of the key, or the open end."""
    w = Window.partitionBy(key).orderBy("active_from")
    nxt = F.lead("active_from").over(w)
    return opened.withColumn("active_to", F.when(nxt.isNull(), open_end()).otherwise(minus_one_microsecond(nxt)))


def restaurant_history(restaurant_docs: DataFrame) -> DataFrame:
    """Full versioned restaurant dimension: a row per name change, ids unique per version."""
    opened = (
        restaurant_versions(restaurant_docs)
        .where("opens")
        .select("restaurant_id", "restaurant_name", F.col("update_ts").alias("active_from"))
    )
    h = _close_ranges(opened, "restaurant_id")
    return h.select(surrogate_id("restaurant_id", "active_from").alias("id"), *h.columns)


def product_presentations(restaurant_docs: DataFrame) -> DataFrame:
    """Each named restaurant version presents its valid menu entries at its update_ts.

    Entries with an invalid price are ignored. A product repeated within one menu with equal
    name and price counts once; with differing values the version does not present it.
    """
    versions = restaurant_versions(restaurant_docs)
    entries = decode.menu_entries(versions, extra=("opens",)).where("valid")
    value = F.struct("product_name", "product_price")
    g = entries.groupBy("restaurant_id", "update_ts", "product_id").agg(
        F.min(value).alias("lo"), F.max(value).alias("hi"), F.max("opens").alias("restaurant_reopened")
    )
    return g.where(F.col("lo") == F.col("hi")).select(
        "product_id",
        "restaurant_id",
        "update_ts",
        F.col("lo.product_name").alias("product_name"),
        F.col("lo.product_price").alias("product_price"),
        "restaurant_reopened",
    )


def product_history(restaurant_docs: DataFrame) -> DataFrame:
    """Full versioned product dimension.

    A presentation opens a new row when it is the product's first, when name, price or
    presenting restaurant differ from the previous presentation (which always equals the
    open row), or when the restaurant itself opened a new version at that instant. A dish
    missing from later menus stays open. If two restaurants present a product at one instant,
    the one with the greatest id does.
    """
    p = product_presentations(restaurant_docs).where(F.col("product_id").isNotNull())
    value = F.struct("restaurant_id", "product_name", "product_price", "restaurant_reopened")
    p = p.groupBy("product_id", "update_ts").agg(F.max(value).alias("p")).select("product_id", "update_ts", "p.*")
    w = Window.partitionBy("product_id").orderBy("update_ts")
    changed: Column = F.lag("update_ts").over(w).isNull() | F.col("restaurant_reopened")
    for c in ("product_name", "product_price", "restaurant_id"):
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    opened = p.withColumn("_opens", changed).where("_opens").select(
        "product_id", "restaurant_id", "product_name", "product_price", F.col("update_ts").alias("active_from")
    )
    h = _close_ranges(opened, "product_id")
    return h.select(surrogate_id("product_id", "active_from").alias("id"), *h.columns)


def menu_changes(restaurant_docs: DataFrame) -> DataFrame:
    """Dishes added, dropped and repriced from each menu of a restaurant to the next.

    Versions without a menu are passed over. A dish whose price can't be read, or whose entries disagree, keeps the price
    of the menu before, as long as it stood there. The first menu makes no changes, and a returning dish is added anew.
    """
    versions = restaurant_versions(restaurant_docs).where(J.elements("v", "$.menu").isNotNull())
    one = Window.partitionBy("restaurant_id")
    versions = versions.withColumns({"n": F.row_number().over(one.orderBy("update_ts")), "next_ts": F.lead("update_ts").over(one.orderBy("update_ts"))})
    entries = decode.menu_entries(versions, extra=("n", "next_ts")).where("product_id is not null")
    price = F.when(F.every("valid") & (F.min("product_price") == F.max("product_price")), F.min("product_price"))
    dishes = entries.groupBy("restaurant_id", "product_id", "n", "update_ts", "next_ts").agg(price.alias("own"), F.min_by("product_name", "idx").alias("product_name"))
    dish = Window.partitionBy("restaurant_id", "product_id")
    dishes = dishes.withColumn("stay", F.col("n") - F.row_number().over(dish.orderBy("n")))  # the same for menus in a row
    stay = Window.partitionBy("restaurant_id", "product_id", "stay").orderBy("n")
    dishes = dishes.withColumn("price", F.last("own", ignorenulls=True).over(stay))
    dishes = dishes.withColumns({"old": F.lag("price").over(stay), "first": F.row_number().over(stay) == 1, "last": F.lead("n").over(stay).isNull()})
    none = F.lit(None).cast("decimal(14,2)")

    def change(kind: str, at: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), F.col(at).alias("update_ts"), old.alias("old_price"), new.alias("new_price"))

    changes = F.array(
        F.when(F.col("first") & (F.col("n") > 1), change("added", "update_ts", none, F.col("price"))),
        F.when(~F.col("first") & (F.col("old") != F.col("price")), change("repriced", "update_ts", F.col("old"), F.col("price"))),
        F.when(F.col("last") & F.col("next_ts").isNotNull(), change("dropped", "next_ts", F.col("price"), none)),
    )
    rows = dishes.select("restaurant_id", "product_id", "product_name", F.explode(F.array_compact(changes)).alias("c"))
    return rows.select("restaurant_id", "c.update_ts", "product_id", "c.change", "product_name", "c.old_price", "c.new_price")


def names_as_of(history: DataFrame, at: dt.datetime = NAMES_AS_OF) -> DataFrame:
    """Each restaurant's name at instant ``at``; restaurants opened later are absent."""
    t = literal(at)
    return history.where((F.col("active_from") <= t) & (t <= F.col("active_to"))).select(
        "restaurant_id", "restaurant_name", "active_from"
    )


def current_menu(products: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Open product rows with their restaurant's open name (dropped dishes stay listed)."""
    p = products.where(F.col("active_to") == open_end())
    r = restaurants.where(F.col("active_to") == open_end()).select("restaurant_id", "restaurant_name")
    return p.join(r, "restaurant_id", "left").select(
        "product_id", "restaurant_id", "restaurant_name", "product_name", "product_price", "active_from"
    )


def priced_at(lines: DataFrame, ts_col: str, products: DataFrame) -> DataFrame:
    """Attach the product version valid at ``ts_col`` (left join; NULL where none is valid).

    An equi-join on the product id with a range condition: each line meets only the few
    versions of its own product.
    """
    h = products.select(
        F.col("product_id").alias("_pid"),
        F.col("id").alias("product_version"),
        F.col("product_price").alias("catalogue_price"),
        F.col("active_from").alias("_from"),
        F.col("active_to").alias("_to"),
    )
    cond = (lines["product_id"] == h["_pid"]) & (h["_from"] <= lines[ts_col]) & (lines[ts_col] <= h["_to"])
    return lines.join(h, cond, "left").drop("_pid", "_from", "_to")


def sales_at_order_time(chosen_lines: DataFrame, stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sold lines priced with the catalogue version valid when the order was placed."""
    o = decode.orders(stg_orders).select("order_key", "order_ts")
    lines = chosen_lines.join(o, "order_key", "left")
    priced = priced_at(lines, "order_ts", products)
    return priced.select(
        "order_key",
        "product_id",
        "order_ts",
        "quantity",
        F.col("price").alias("charged_price"),
        "catalogue_price",
        (F.col("price") - F.col("catalogue_price")).cast("decimal(15,2)").alias("price_gap"),
    )


def settlement_all_versions(
    chosen_lines: DataFrame, dm_orders: DataFrame, products: DataFrame, restaurants: DataFrame
) -> Report:
    """Daily settlement keeping sales of closed versions, each line priced at order time."""
    o = dm_orders.where(decode.is_closed(F.col("order_status"))).select(
        "order_key", "restaurant_id", "order_ts", F.to_date("order_ts").alias("settlement_date")
    )
    lines = chosen_lines.select(
        "product_id", "order_key", F.col("quantity").alias("count"), F.col("product_cost").alias("total_sum"),
        "bonus_payment", "bonus_grant",
    ).join(o, "order_key")
    priced = priced_at(lines, "order_ts", products).where(F.col("product_version").isNotNull())
    sums = settlement_sums(priced, F.col("catalogue_price"))
    names = restaurants.where(F.col("active_to") == open_end()).select("restaurant_id", "restaurant_name")
    return finish_settlement(sums, names)


def courier_name_history(courier_feed: DataFrame) -> DataFrame:
    """One row per stretch of consecutive listing runs in which a courier kept the same name."""
    v = J.parse(F.col("item"))
    items = courier_feed.select(
        J.text(v, "$._id").alias("courier_id"), "fetched_at", J.get(v, "$.name", "string").alias("courier_name")
    ).where(F.col("courier_id").isNotNull())
    runs = items.groupBy("courier_id", "fetched_at").agg(F.max("courier_name").alias("courier_name"))
    w = Window.partitionBy("courier_id").orderBy("fetched_at")
    start = (~F.col("courier_name").eqNullSafe(F.lag("courier_name").over(w))) | F.lag("fetched_at").over(w).isNull()
    marked = runs.withColumn("_start", start.cast("int"))
    stretched = marked.withColumn(
        "_stretch", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return stretched.groupBy("courier_id", "_stretch").agg(
        F.first("courier_name").alias("courier_name"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ).drop("_stretch")

