"""Erasure of a customer's personal data, which also holds for everything loaded later.

A request is kept in the table ``erasures``. It overwrites the customer's name and login and
the addresses of their deliveries, in staging and dimensions, and every later load overwrites
them in the rows it stages. Ids, links, ratings and amounts stay, so payouts do too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.plans import decode
from larder.store import Store

ERASED = "erased"
# Personal fields of each staged table's documents.
PERSONAL = {"stg_users": ("name", "login"), "stg_deliveries": ("address",)}


def overwritten(document: Column, fields: tuple[str, ...]) -> Column:
    """The JSON object with other texts in ``fields``, where it has them; all else stays."""
    members = F.from_json(document, "map<string,variant>")
    return F.to_json(F.transform_values(members, lambda key, value: F.when(key.isin(*fields), F.parse_json(F.lit(f'"{ERASED}"'))).otherwise(value)))


def records_of(store: Store, table: str, users: DataFrame, rows: DataFrame) -> DataFrame:
    """Ids of those staged ``rows`` that hold personal data of ``users`` (column ``user_id``)."""
    if table == "stg_users":
        return rows.join(users, rows["object_id"] == users["user_id"], "left_semi").select("object_id")
    orders = decode.orders(store.read("stg_orders")).select("order_key", "user_id").join(users, "user_id", "left_semi").select("order_key")
    return rows.select("object_id", J.text(J.parse("object_value"), "$.order_id").alias("order_key")).join(orders, "order_key", "left_semi").select("object_id")


def without_erased(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Newly staged ``rows`` of ``table``, without the personal data of erased customers."""
    if table not in PERSONAL or not store.exists("erasures"):
        return rows
    erased = records_of(store, table, store.read("erasures"), rows).distinct().withColumn("_erased", F.lit(True))
    value = F.when(F.col("_erased"), overwritten(F.col("object_value"), PERSONAL[table])).otherwise(F.col("object_value"))
    return rows.join(erased, "object_id", "left").withColumn("object_value", value).select(*rows.columns)


def erase_customer(store: Store, user_id: str) -> DataFrame:
    """Erase one customer; returns ``table_name`` and ``record_key`` of each record that was overwritten.

    Each of the four tables is written anew, so that no folder in use holds the old values; folders that are out of use
    have to be deleted by whoever owns the storage. An unknown id overwrites nothing, but stays listed for later loads.
    """
    spark = store.spark
    user = spark.createDataFrame([(user_id,)], "user_id string")
    found = {table: records_of(store, table, user, store.read(table)).distinct() for table in PERSONAL}
    folders = {"stg_users": "dm_users", "stg_deliveries": "dm_deliveries"}
    keys = {"dm_users": "user_id", "dm_deliveries": "delivery_id"}
    listed = []
    for staged, dimension in folders.items():
        ids = spark.createDataFrame(found[staged].collect(), "object_id string")  # one customer's records
        store_rows, loaded = store.read(staged), store.read(dimension)
        key = loaded[keys[dimension]]
        listed.append(ids.select(F.lit(staged).alias("table_name"), F.col("object_id").alias("record_key")))
        listed.append(loaded.join(ids, key == ids["object_id"], "left_semi").select(F.lit(dimension).alias("table_name"), key.alias("record_key")))
        mine = F.col("_mine").isNotNull()
        marked = ids.withColumn("_mine", F.lit(True))
        value = F.when(mine, overwritten(F.col("object_value"), PERSONAL[staged])).otherwise(F.col("object_value"))
        new_staged = store_rows.join(F.broadcast(marked), "object_id", "left").withColumn("object_value", value)
        columns = ("user_name", "user_login") if dimension == "dm_users" else ("address",)
        matched = loaded.join(F.broadcast(marked.withColumnRenamed("object_id", keys[dimension])), keys[dimension], "left")
        new_loaded = matched.withColumns({c: F.when(mine, F.lit(ERASED)).otherwise(F.col(c)) for c in columns})
        store.write(staged, new_staged, replace=True)
        store.write(dimension, new_loaded, replace=True)
    store.write("erasures", user)
    store.commit()
    out = listed[0]
    for part in listed[1:]:
        out = out.unionByName(part)
    return out
