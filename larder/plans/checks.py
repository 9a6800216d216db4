"""Quality checks of source and staged records, run before dimensions are written.

Each check returns violation rows. Loads judge their own records and set refused ones aside or
fail, see :class:`larder.operators.quality.Refusals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.time import MAX_YEAR, MIN_YEAR, read_ts
from larder.operators.quality import nulls, orphans
from larder.plans import decode

# Longest rank name the warehouse stores, in characters.
MAX_NAME_LENGTH = 2048


def _present(v, path):
    return J.is_present(v, path)


def not_null(stg: dict[str, DataFrame]) -> DataFrame:
    """Required fields missing or JSON null in the latest staged records (empty text is present)."""
    out = []
    v = J.parse(F.col("object_value"))
    u = stg["stg_users"].select("object_id", v.alias("v"))
    out.append(nulls(u, "object_id", {"name": _present("v", "$.name"), "login": _present("v", "$.login")}).withColumn("source", F.lit("stg_users")))
    r = stg["stg_restaurants"].select("object_id", v.alias("v"))
    out.append(nulls(r, "object_id", {"name": _present("v", "$.name")}).withColumn("source", F.lit("stg_restaurants")))
    o = stg["stg_orders"].select("object_id", v.alias("v"))
    out.append(
        nulls(
            o,
            "object_id",
            {
                "date": _present("v", "$.date"),
                "final_status": _present("v", "$.final_status"),
                "user.id": _present("v", "$.user.id"),
                "restaurant.id": J.nested_text(F.col("v"), "$.restaurant", "id").isNotNull(),
            },
        ).withColumn("source", F.lit("stg_orders"))
    )
    c = stg["stg_couriers"].select("object_id", v.alias("v"))
    out.append(nulls(c, "object_id", {"name": _present("v", "$.name")}).withColumn("source", F.lit("stg_couriers")))
    d = stg["stg_deliveries"].select("object_id", v.alias("v"))
    fields = ("order_id", "courier_id", "address", "delivery_ts", "rate", "tip_sum")
    out.append(nulls(d, "object_id", {f: _present("v", f"$.{f}") for f in fields}).withColumn("source", F.lit("stg_deliveries")))
    res = out[0]
    for x in out[1:]:
        res = res.unionByName(x)
    return res.select("source", "object_id", "field")


def _range_rows(df: DataFrame, source: str, key, field: str, rule: str, v, path: str, ok) -> DataFrame:
    """Violations of one numeric rule; only JSON numbers are judged."""
    return df.where(J.is_number(v, path) & ~ok).select(
        F.lit(source).alias("source"),
        key.alias("record_key"),
        F.lit(field).alias("field"),
        F.lit(rule).alias("rule"),
        J.compact_value(J.field(v, path)).alias("value"),
    )


def ranges(stg_events: DataFrame, stg_ranks: DataFrame, stg_restaurants: DataFrame, stg_orders: DataFrame, stg_deliveries: DataFrame) -> DataFrame:
    """Values outside accepted ranges; unreadable or null values pass here."""
    out = []
    ev = stg_events.select("id", F.posexplode(J.elements(J.parse(F.col("event_value")), "$.product_payments")).alias("idx", "e"))
    key = F.concat_ws("/", F.col("id").cast("string"), F.col("idx").cast("string"))
    e = F.col("e")
    out.append(_range_rows(ev, "stg_bonus_events", key, "product_payments.price", "price_nonnegative", e, "$.price", J.get(e, "$.price", "double") >= 0))
    for f in ("product_cost", "bonus_payment", "bonus_grant"):
        out.append(_range_rows(ev, "stg_bonus_events", key, f"product_payments.{f}", "money_nonnegative", e, f"$.{f}", J.get(e, f"$.{f}", "double") >= 0))
    out.append(_range_rows(ev, "stg_bonus_events", key, "product_payments.quantity", "quantity_nonnegative", e, "$.quantity", J.get(e, "$.quantity", "double") >= 0))
    rv = decode.restaurants(stg_restaurants)
    me = rv.select("restaurant_id", F.posexplode(J.elements(F.col("v"), "$.menu")).alias("idx", "e"))
    out.append(
        _range_rows(me, "stg_restaurants", F.concat_ws("/", "restaurant_id", J.text(e, "$._id")), "menu.price", "price_nonnegative", e, "$.price", J.get(e, "$.price", "double") >= 0)
    )
    ov = stg_orders.select("object_id", J.parse(F.col("object_value")).alias("v"))
    ots = read_ts(J.text(F.col("v"), "$.date"))
    out.append(
        ov.where(ots.isNotNull() & ~F.year(ots).between(MIN_YEAR, MAX_YEAR)).select(
            F.lit("stg_orders").alias("source"), F.col("object_id").alias("record_key"), F.lit("date").alias("field"),
            F.lit("year_2022_to_2499").alias("rule"), J.text(F.col("v"), "$.date").alias("value"),
        )
    )
    dv = stg_deliveries.select("object_id", "delivery_ts", J.parse(F.col("object_value")).alias("v"))
    vv = F.col("v")
    out.append(_range_rows(dv, "stg_deliveries", F.col("object_id"), "tip_sum", "money_nonnegative", vv, "$.tip_sum", J.get(vv, "$.tip_sum", "double") >= 0))
    out.append(_range_rows(dv, "stg_deliveries", F.col("object_id"), "rate", "rate_0_to_5", vv, "$.rate", J.get(vv, "$.rate", "double").between(0, 5)))
    out.append(
        dv.where(~F.year("delivery_ts").between(MIN_YEAR, MAX_YEAR)).select(
            F.lit("stg_deliveries").alias("source"), F.col("object_id").alias("record_key"), F.lit("delivery_ts").alias("field"),
            F.lit("year_2022_to_2499").alias("rule"), J.text(vv, "$.delivery_ts").alias("value"),
        )
    )
    out.append(
        stg_ranks.where(F.char_length("name") > MAX_NAME_LENGTH).select(
            F.lit("stg_bonus_ranks").alias("source"), F.col("id").cast("string").alias("record_key"), F.lit("name").alias("field"),
            F.lit("name_max_2048").alias("rule"), F.col("name").alias("value"),
        )
    )
    res = out[0]
    for x in out[1:]:
        res = res.unionByName(x)
    return res.dropDuplicates(["source", "record_key", "field", "value"])


def unique(stg_events: DataFrame, stg_restaurants: DataFrame, docs: dict[str, DataFrame]) -> DataFrame:
    """Keys that occur more than once where a load requires one."""
    rv = decode.restaurants(stg_restaurants)
    me = rv.select("restaurant_id", F.explode(J.elements(F.col("v"), "$.menu")).alias("e")).select(
        "restaurant_id", J.text(F.col("e"), "$._id").alias("product_id")
    )
    menu_product = me.groupBy("restaurant_id", "product_id").agg(F.count("*").alias("n")).where("n > 1").select(
        F.lit("menu_product").alias("check"), F.concat_ws("/", "restaurant_id", "product_id").alias("key"), "n"
    )
    two = me.groupBy("product_id").agg(F.countDistinct("restaurant_id").alias("n")).where("n > 1").select(
        F.lit("product_two_restaurants").alias("check"), F.col("product_id").alias("key"), "n"
    )
    ev = stg_events.select("id", F.explode(J.elements(J.parse(F.col("event_value")), "$.product_payments")).alias("e")).select(
        "id", J.text(F.col("e"), "$.product_id").alias("product_id")
    )
    event_product = ev.groupBy("id", "product_id").agg(F.count("*").alias("n")).where("n > 1").select(
        F.lit("event_product").alias("check"), F.concat_ws("/", F.col("id").cast("string"), "product_id").alias("key"), "n"
    )
    out = menu_product.unionByName(two).unionByName(event_product)
    for table, df in docs.items():
        c = df.select("object_id", "update_ts", J.canonical(F.col("payload")).alias("p")).distinct()
        conflicts = c.groupBy("object_id", "update_ts").agg(F.count("*").alias("n")).where("n > 1").select(
            F.lit("version_conflict").alias("check"),
            F.concat_ws("/", F.lit(table), "object_id", F.date_format("update_ts", "yyyy-MM-dd HH:mm:ss.SSS")).alias("key"),
            "n",
        )
        out = out.unionByName(conflicts)
    return out


def foreign_keys(src) -> DataFrame:
    """References between source records that resolve to nothing (absent references skipped)."""
    users = src.read("user_docs", "object_id")
    restaurants = src.read("restaurant_docs", "object_id")
    orders = src.read("order_docs", "object_id", "payload")
    cv = J.parse(F.col("item"))
    couriers = src.read("courier_feed", "item").select(J.text(cv, "$._id").alias("courier_id"))
    bonus_users = src.read("bonus_users", "id", "order_user_id")
    ev = src.read("bonus_outbox", "id", "event_type", "event_value").where(F.col("event_type") == "bonus_transaction")
    ev = ev.select("id", J.text(J.parse(F.col("event_value")), "$.user_id").alias("user_id"))
    ov = J.parse(F.col("payload"))
    o = orders.select("object_id", J.text(ov, "$.user.id").alias("user_id"), J.nested_text(ov, "$.restaurant", "id").alias("restaurant_id"))
    dv = J.parse(F.col("item"))
    d = src.read("delivery_feed", "item").select(
        J.text(dv, "$.delivery_id").alias("delivery_id"), J.text(dv, "$.order_id").alias("order_id"), J.text(dv, "$.courier_id").alias("courier_id")
    )

    def rows(name, df, child_key, column):
        return df.select(F.lit(name).alias("reference"), F.col(child_key).cast("string").alias("child_key"), F.col(column).cast("string").alias("missing_value"))

    bu = bonus_users.select(F.col("id").cast("string").alias("id_text"), "id")
    out = [
        rows("loyalty_user_to_user", orphans(bonus_users, "order_user_id", users, "object_id"), "id", "order_user_id"),
        rows("event_to_loyalty_user", orphans(ev, "user_id", bu, "id_text"), "id", "user_id"),
        rows("order_to_user", orphans(o, "user_id", users, "object_id"), "object_id", "user_id"),
        rows("order_to_restaurant", orphans(o, "restaurant_id", restaurants, "object_id"), "object_id", "restaurant_id"),
        rows("delivery_to_order", orphans(d, "order_id", orders, "object_id"), "delivery_id", "order_id"),
        rows("delivery_to_courier", orphans(d, "courier_id", couriers, "courier_id"), "delivery_id", "courier_id"),
    ]
    res = out[0]
    for x in out[1:]:
        res = res.unionByName(x)
    return res.distinct()


def payloads(src) -> DataFrame:
    """Malformed JSON bodies and values that cannot be read as their declared types."""
    ob = src.read("bonus_outbox", "id", "event_value")
    v = J.parse(F.col("event_value"))
    body = ob.where(v.isNull()).select(
        F.lit("bonus_outbox").alias("source"), F.col("id").cast("string").alias("record_key"), F.lit("body").alias("field"), F.lit(None).cast("string").alias("value")
    )
    lines = ob.select("id", F.posexplode(J.elements(v, "$.product_payments")).alias("idx", "e"))
    e = F.col("e")
    key = F.concat_ws("/", F.col("id").cast("string"), F.col("idx").cast("string"))

    def bad(df, source, k, field, path, ok, v_=e):
        return df.where(~ok).select(
            F.lit(source).alias("source"), k.alias("record_key"), F.lit(field).alias("field"),
            F.when(J.field(v_, path).isNotNull(), J.compact_value(J.field(v_, path))).alias("value"),
        )

    out = [body, bad(lines, "bonus_outbox", key, "product_payments.quantity", "$.quantity", J.is_integer(e, "$.quantity"))]
    for f in decode.LINE_MONEY_FIELDS:
        out.append(bad(lines, "bonus_outbox", key, f"product_payments.{f}", f"$.{f}", J.is_number(e, f"$.{f}")))
    rd = src.read("restaurant_docs", "object_id", "payload")
    menu = rd.select("object_id", F.explode(J.elements(J.parse(F.col("payload")), "$.menu")).alias("e"))
    out.append(bad(menu, "restaurant_docs", F.concat_ws("/", "object_id", J.text(e, "$._id")), "menu.price", "$.price", J.is_number(e, "$.price")))
    df = src.read("delivery_feed", "item").select(J.parse(F.col("item")).alias("v"))
    dv = F.col("v")
    dk = J.text(dv, "$.delivery_id")
    out.append(bad(df, "delivery_feed", dk, "rate", "$.rate", ~J.is_present(dv, "$.rate") | J.is_integer(dv, "$.rate"), dv))
    out.append(bad(df, "delivery_feed", dk, "tip_sum", "$.tip_sum", J.is_number(dv, "$.tip_sum"), dv))
    ts_text = J.get(dv, "$.delivery_ts", "string")
    out.append(
        bad(df, "delivery_feed", dk, "delivery_ts", "$.delivery_ts",
            ~(J.field_type(dv, "$.delivery_ts") == "STRING") | read_ts(ts_text).isNotNull(), dv)
    )
    res = out[0]
    for x in out[1:]:
        res = res.unionByName(x)
    return res.distinct()
