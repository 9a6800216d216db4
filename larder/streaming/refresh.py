"""The whole warehouse refresh driven by one streaming query over all sources.

The eight raw inputs are read as file streams, tagged with their source name and unioned by
column name into one stream. Each micro-batch is split back into per-source rows and carried
through staging, dimensions, facts and both reports with :func:`larder.plans.refresh.refresh`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.plans.refresh import Batch, refresh
from larder.sources.tables import SOURCE_COLUMNS
from larder.store import Store
from larder.streaming.ingest import start, table_stream


def source_streams(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    streams = None
    for name in SOURCE_COLUMNS:
        s = table_stream(spark, root, name, max_files).withColumn("source", F.lit(name))
        streams = s if streams is None else streams.unionByName(s, allowMissingColumns=True)
    return streams


def split_sources(rows: DataFrame) -> Batch:
    return Batch(**{f.name: rows.where(F.col("source") == f.name).select(*SOURCE_COLUMNS[f.name]) for f in fields(Batch)})


def drive_refresh(store: Store, stream: DataFrame, checkpoint: str, run_date: dt.date, name: str = "stream_warehouse_refresh") -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        done = store.position(name)
        if done is not None and batch_id <= done:
            return
        rows = batch.persist()
        store.set_position(name, batch_id)  # recorded together with what the refresh writes
        try:
            refresh(store, split_sources(rows), run_date)
        except Exception:
            store.discard()
            raise
        finally:
            rows.unpersist()

    return start(stream, run, checkpoint)
