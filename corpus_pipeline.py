"""From raw documents to packed training sequences, in stages that are each stored before the next begins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.lines import remove_lines, repeated_lines
from larder.llm.packing import pack_documents
from larder.llm.passages import remove_repeats
from larder.llm.quality import score_documents
from larder.llm.similar import group_similar
from larder.llm.state import read_table
from larder.session import scratch_root


# Names each stored row, as document ids can be null or repeated. Rows with smaller numbers count as earlier.
ROW = "stored_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row; it holds for later stages once the result is stored."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def recounted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with each text's length as it is now; documents without a word left go."""
    length = F.length("text").cast(like.schema["n_chars"].dataType)
    return docs.where(F.col("text").rlike(r"\S")).withColumn("n_chars", length).select(*like.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules, learned from all labels, don't reject, each with its row number."""
    docs = numbered(docs)
    scored = score_documents(docs, read_table(spark, root, "labels"), F.lit(True))
    return scored.where("predicted = 1").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that an earlier document or line has, equal or one word apart."""
    return recounted(remove_lines(docs, repeated_lines(docs, ROW), ROW), docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of similar ones."""
    kept = group_similar(docs, ROW).where("kept").select(ROW)
    return docs.join(kept, ROW, "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return recounted(remove_repeats(docs, ROW), docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each piece of the documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_similar),
    ("substring dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is kept in the session's shared folder."""
    folder, docs = scratch_root(spark, "corpus"), read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
