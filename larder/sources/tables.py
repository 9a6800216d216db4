"""Raw source tables, as the loaders receive them from the three source systems.

Each source is one Parquet table under a root folder. Readers select only the columns a job
uses, so Parquet column pruning and filter pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of every raw input table, in stored order.
SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "bonus_outbox": ("id", "event_ts", "event_type", "event_value"),
    "bonus_ranks": ("id", "name", "bonus_percent", "min_payment_threshold"),
    "bonus_users": ("id", "order_user_id"),
    "user_docs": ("object_id", "update_ts", "payload", "exported_at"),
    "restaurant_docs": ("object_id", "update_ts", "payload", "exported_at"),
    "order_docs": ("object_id", "update_ts", "payload", "exported_at"),
    "courier_feed": ("fetched_at", "page_offset", "item"),
    "delivery_feed": ("fetched_at", "request_from", "page_offset", "item"),
}

DOCUMENT_TABLES = ("user_docs", "restaurant_docs", "order_docs")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read raw table ``name`` under ``root``, keeping only ``columns`` (all when none given)."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*(columns or SOURCE_COLUMNS[name]))


class Sources:
    """The raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str, *columns: str) -> DataFrame:
        return read_source(self.spark, self.root, name, *columns)
