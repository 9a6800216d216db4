"""Input tables, and intermediate results kept where all executors reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import shared_folder
from larder.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
