"""Staging jobs: land raw source rows into keyed staging tables.

Each job takes the rows read from a source in this run (already filtered by its cursor, see
:func:`read_since`) and returns the staged rows of this batch, one per key. The caller
upserts them into the staging table and stores the new cursor. Document bodies are kept
whole as canonical JSON text, so new fields can be extracted later and equal documents
compare equal byte for byte.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.time import DOCUMENT_START, literal, read_ts
from larder.operators.dedup import latest_per_key

# Source table of each document staging job.
DOCUMENT_SOURCES = {"stg_users": "user_docs", "stg_restaurants": "restaurant_docs", "stg_orders": "order_docs"}


def read_since(rows: DataFrame, column: str, cursor) -> DataFrame:
    """Rows strictly after ``cursor`` on ``column``; all rows when there is no cursor.

    The cursor is a literal, so the comparison is pushed into the Parquet scan.
    """
    if cursor is None:
        return rows
    return rows.where(F.col(column) > literal(cursor))


def stage_id_rows(rows: DataFrame) -> DataFrame:
    """Outbox, ranks and loyalty users: copied as they are, one row per ``id``.

    Source ids are unique, so this is a copy; a repeated id (a source that re-sends) keeps
    its greatest row deterministically.
    """
    return latest_per_key(rows, ["id"], [c for c in rows.columns if c != "id"])


def stage_documents(docs: DataFrame, cursor: dt.datetime | None = None, keep_variant: bool = False, per: tuple[str, ...] = ()) -> DataFrame:
    """Latest version per document among rows with ``update_ts`` after the cursor.

    Ties on ``update_ts`` go to the latest ``exported_at``, then to the greatest payload in
    code-point order, so exact repeated rows collapse and the choice is deterministic.
    With ``keep_variant`` the parsed body is kept as column ``v`` for jobs in the same plan,
    so each chosen document is parsed once. Columns named in ``per`` join the key.
    """
    start = cursor if cursor is not None else DOCUMENT_START
    rows = docs.where(F.col("update_ts") > literal(start)).select("object_id", *per, "update_ts", "exported_at", "payload")
    best = latest_per_key(rows, ["object_id", *per], ["update_ts", "exported_at", "payload"])
    parsed = best.select("object_id", *per, "update_ts", "payload", J.parse(F.col("payload")).alias("v"))
    out = parsed.select("object_id", *per, F.coalesce(F.to_json("v"), F.col("payload")).alias("object_value"), "update_ts", "v")
    return out if keep_variant else out.drop("v")


def stage_deliveries(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per delivery id: the item read last (greatest ``fetched_at``).

    Repeated page reads collapse on the key and a later correction wins. ``delivery_ts`` is
    read from the item's text at full precision; items whose time cannot be read are not
    staged. Columns named in ``per`` join the key.
    """
    v = J.parse(F.col("item"))
    items = feed.select(
        J.text(v, "$.delivery_id").alias("object_id"),
        F.col("fetched_at"),
        J.canonical(F.col("item")).alias("object_value"),
        read_ts(J.text(v, "$.delivery_ts")).alias("delivery_ts"),
        *per,
    ).where(F.col("object_id").isNotNull() & F.col("delivery_ts").isNotNull())
    best = latest_per_key(items, ["object_id", *per], ["fetched_at", "object_value"])
    return best.select("object_id", *per, "object_value", "delivery_ts")


def unreadable_deliveries(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Delivery ids of which no item has a readable ``delivery_ts``, as refused records."""
    v = J.parse(F.col("item"))
    items = feed.select(J.text(v, "$.delivery_id").alias("record_key"), read_ts(J.text(v, "$.delivery_ts")).alias("ts"), *per)
    return items.groupBy("record_key", *per).agg(F.count("ts").alias("readable")).where("readable = 0").select(
        "record_key", F.lit("unreadable_delivery_ts").alias("reason"), *per
    )


def courier_runs(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Courier listing items as (object_id, fetched_at, object_value), one per courier and run."""
    v = J.parse(F.col("item"))
    items = feed.select(
        J.text(v, "$._id").alias("object_id"),
        F.col("fetched_at"),
        J.canonical(F.col("item")).alias("object_value"),
        *extra,
    ).where(F.col("object_id").isNotNull())
    return items.groupBy("object_id", "fetched_at", *extra).agg(F.max("object_value").alias("object_value"))


def content_starts() -> Column:
    """Whether a courier's listing run has other content than the one before. The window is per courier."""
    prev = F.lag("object_value").over(Window.partitionBy("object_id").orderBy("fetched_at"))
    return prev.isNull() | (prev != F.col("object_value"))


def stage_couriers(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Apply listing snapshot runs in ``fetched_at`` order with change-aware stamps.

    ``object_value`` is the courier's item from the last run listing it. ``processed_ts`` is
    the first run of the final unbroken stretch of runs with that same content: an unchanged
    resend never moves it, a change (even a change back) does. ``existing`` staged rows
    take part as a run at their own ``processed_ts``, so a batch continues earlier state.
    The window is per courier and holds one row per listing run.
    """
    runs = courier_runs(feed)
    if existing is not None:
        runs = runs.unionByName(
            existing.select("object_id", F.col("processed_ts").alias("fetched_at"), "object_value")
        )
        runs = runs.groupBy("object_id", "fetched_at").agg(F.max("object_value").alias("object_value"))
    marked = runs.withColumn("_start", content_starts())
    return marked.groupBy("object_id").agg(
        F.max_by("object_value", "fetched_at").alias("object_value"),
        F.max(F.when(F.col("_start"), F.col("fetched_at"))).alias("processed_ts"),
    )


def land_documents(docs: dict[str, DataFrame]) -> DataFrame:
    """Every distinct exported document version with its canonical JSON text.

    Keys are sorted at every depth and number spelling is normalised, so equal documents
    give byte-equal text and canonical text maps to itself.
    """
    out = None
    for source, df in docs.items():
        d = df.select(F.lit(source).alias("source"), "object_id", "update_ts", "payload").distinct()
        d = d.withColumn("canonical", J.canonical(F.col("payload")))
        out = d if out is None else out.unionByName(d)
    return out
