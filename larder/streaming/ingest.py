"""Streaming ingestion into the stored warehouse.

Every stream writes through ``foreachBatch`` into :class:`larder.store.Store`. Each batch's
rows are written to new folders and recorded together with the batch id, so a batch that
Spark replays after a failure (same id) is recognised and skipped, and a restarted stream
resumes from its checkpoint without loss or duplication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions import json as J
from larder.functions.money import WIDE_MONEY
from larder.plans import staging as stg
from larder.sources.tables import table_path
from larder.store import Store


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only files matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A source table's files as a stream, whether the table is one file or a folder of them."""
    path = table_path(root, name)
    table = spark.read.parquet(path)
    if all(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return file_stream(spark, root, table.schema, glob=f"{name}.parquet", max_files=max_files)
    return file_stream(spark, path, table.schema, max_files=max_files)


def idempotent(store: Store, name: str, apply: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so a replayed batch id changes nothing, and a failed batch leaves nothing behind."""

    def run(batch: DataFrame, batch_id: int) -> None:
        done = store.position(name)
        if done is not None and batch_id <= done:
            return
        try:
            apply(batch)
            store.set_position(name, batch_id)
            store.commit()
        except Exception:
            store.discard()
            raise

    return run


def start(stream: DataFrame, fn, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def ingest_outbox(store: Store, stream: DataFrame, checkpoint: str, name: str = "stream_ingest_outbox") -> StreamingQuery:
    """Upsert outbox rows by id into stg_bonus_events; late events load because their id is new."""

    def apply(batch: DataFrame) -> None:
        store.write("stg_bonus_events", stg.stage_id_rows(batch.select("id", "event_ts", "event_type", "event_value")))

    return start(stream, idempotent(store, name, apply), checkpoint)


def ingest_documents(store: Store, table: str, stream: DataFrame, checkpoint: str) -> StreamingQuery:
    """Keep the newest version per document in ``table`` (stg_users, stg_restaurants, stg_orders).

    Arrival is tracked instead of a time cursor, so versions exported late are seen; the
    table keeps the greatest update_ts per document, so they never replace a newer version.
    """

    def apply(batch: DataFrame) -> None:
        store.write(table, stg.stage_documents(batch, stg.DOCUMENT_START))

    return start(stream, idempotent(store, f"stream_{table}", apply), checkpoint)


def ingest_deliveries(store: Store, stream: DataFrame, checkpoint: str, name: str = "stream_ingest_deliveries") -> StreamingQuery:
    """Upsert delivery items by delivery id; repeated reads collapse and corrections win."""

    def apply(batch: DataFrame) -> None:
        store.write("stg_deliveries", stg.stage_deliveries(batch))

    return start(stream, idempotent(store, name, apply), checkpoint)


def _hour_rows(staged: DataFrame) -> DataFrame:
    v = J.parse(F.col("object_value"))
    ts = F.col("delivery_ts")
    return staged.select(
        J.text(v, "$.courier_id").alias("courier_id"),
        F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)).alias("hour_start"),
        F.when(J.is_number(v, "$.tip_sum"), J.get(v, "$.tip_sum", "decimal(14,2)")).alias("tip"),
    )


def maintain_tips_hourly(store: Store, stream: DataFrame, checkpoint: str, name: str = "stream_courier_tips_hourly") -> StreamingQuery:
    """Hourly deliveries and tips per courier, kept current as items and corrections arrive.

    Each batch upserts its items into staging, then recomputes only the (courier, hour)
    windows the batch touched, from the staged rows: windows of the items' new values and of
    the values they replace. No item is ever dropped as late; a correction moves its
    contribution. Windows left empty are stored with zero deliveries.
    """

    def apply(batch: DataFrame) -> None:
        new = stg.stage_deliveries(batch)
        previous = store.read("stg_deliveries").join(new.select("object_id"), "object_id", "left_semi")
        touched = _hour_rows(previous).unionByName(_hour_rows(new)).select("courier_id", "hour_start").distinct()
        store.write("stg_deliveries", new)
        rows = _hour_rows(store.read("stg_deliveries")).join(touched, ["courier_id", "hour_start"], "left_semi")
        agg = rows.groupBy("courier_id", "hour_start").agg(F.count("*").alias("deliveries"), F.sum("tip").alias("tips"))
        out = touched.join(agg, ["courier_id", "hour_start"], "left").select(
            "courier_id",
            "hour_start",
            F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
            F.coalesce("tips", F.lit(0)).cast(WIDE_MONEY).alias("tips"),
        )
        store.write("courier_tips_hourly", out)

    return start(stream, idempotent(store, name, apply), checkpoint)


def tips_hourly(store: Store) -> DataFrame:
    return store.read("courier_tips_hourly").where(F.col("deliveries") > 0)
