"""Readers for source systems reached directly instead of through exported tables.

* Relational tables (the loyalty database) through JDBC, read in parallel ranges of the id
  column and only above the stored id cursor; the cursor predicate is pushed into the
  database query.
* Document exports as JSON-lines files, one document per line; the envelope columns the
  staging jobs need (object id, update time, whole body) are taken from the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.time import literal, read_ts


def read_jdbc_since(
    spark: SparkSession,
    url: str,
    table: str,
    cursor: int | None,
    upper_bound: int,
    partitions: int,
    properties: dict | None = None,
    id_column: str = "id",
) -> DataFrame:
    """Rows of ``table`` with ``id_column`` above ``cursor``, read by ``partitions`` parallel range queries."""
    lower = (cursor if cursor is not None else -1) + 1
    df = spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=lower,
        upperBound=max(upper_bound, lower + 1),
        numPartitions=partitions,
        properties=properties or {},
    )
    return df if cursor is None else df.where(F.col(id_column) > F.lit(cursor))


def read_document_lines(spark: SparkSession, path: str, exported_at=None) -> DataFrame:
    """JSON-lines document exports as rows of (object_id, update_ts, payload, exported_at).

    ``exported_at`` defaults to NULL; lines that are not JSON objects with an ``_id`` are
    dropped here and reported by the payload checks of the exported tables.
    """
    lines = spark.read.text(path).select(F.col("value").alias("payload"))
    v = J.parse(F.col("payload"))
    out = lines.select(
        J.text(v, "$._id").alias("object_id"),
        read_ts(J.text(v, "$.update_ts")).alias("update_ts"),
        "payload",
        literal(exported_at).cast("timestamp_ntz").alias("exported_at"),
    )
    return out.where(F.col("object_id").isNotNull() & F.col("update_ts").isNotNull())
