"""Groups of identical texts, by naming blocks of text with integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.state import checkpointed, read_table

BLOCK_BYTES = 4096


def blocks_of(text: Column, size: int) -> Column:
    """The text's UTF-8 bytes in blocks of ``size``; an empty text has one empty block."""
    raw = F.encode(text, "UTF-8")
    last = F.greatest(F.lit(0), F.floor((F.octet_length(text) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * size + 1, F.lit(size)))


def safe_seed(blocks: DataFrame, hash_bits: int) -> int:
    """The first seed under which no two different blocks have the same hash.

    Only one row per distinct block is compared, so common blocks cost no more than rare ones.
    """
    for seed in range(64):
        named = blocks.select(short_hash(F.col("block"), seed, hash_bits).alias("hash"), "block")
        clash = named.groupBy("hash", "block").agg(F.lit(1)).groupBy("hash").count().where("count > 1")
        if clash.isEmpty():
            return seed
    raise ValueError(f"{hash_bits} bits are too few to tell the blocks apart")


def short_hash(block: Column, seed: int, bits: int) -> Column:
    return F.shiftright(F.xxhash64(F.lit(seed), block), 64 - bits)


def named_by_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with an integer ``name`` for each distinct value of ``keys``, given in sorted order."""
    names = rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    names = checkpointed(names.withColumn("name", F.monotonically_increasing_id()))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
    return rows.alias("r").join(names.alias("n"), same).select("r.*", "n.name")


def group_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """For each row, the row that stays of all rows with the same text.

    Texts are cut into blocks of fixed size. Distinct blocks get integer names in sorted order, then distinct
    pairs of neighbouring names do, until each text has one name. Equal texts, and only those, end with the same
    length and name: blocks travel as hashes, but only under a seed for which all distinct blocks of the input
    were compared and none share a hash.

    A null text counts as empty. Of equal texts the row with the largest id stays; a null id is the smallest,
    and of rows that repeat both id and text one stays. An empty table gives an empty result. Other columns are
    not read.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("blocks", blocks_of(F.col("text"), block_bytes))
    seed = safe_seed(rows.select(F.explode("blocks").alias("block")), hash_bits)
    rows = checkpointed(
        rows.select(
            F.monotonically_increasing_id().alias("row"), "id", F.octet_length("text").alias("bytes"), F.sha2("text", 256).alias("sha256"),
            F.transform("blocks", lambda b: short_hash(b, seed, hash_bits)).alias("hashes"),
        )
    )
    width = rows.agg(F.max(F.size("hashes"))).first()[0] or 1
    parts = rows.select("row", "bytes", F.posexplode("hashes").alias("at", "hash"))
    parts = checkpointed(named_by_order(parts, "hash").select("row", "bytes", "at", "name"))
    done = parts.where(F.col("bytes") <= block_bytes)
    parts = parts.where(F.col("bytes") > block_bytes)
    while width > 1:
        pairs = parts.groupBy("row", "bytes", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"), F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right")
        )
        parts = checkpointed(named_by_order(pairs, "left", "right").select("row", "bytes", "at", "name"))
        width = (width + 1) // 2
    named = done.unionByName(parts).select("row", "bytes", "name")
    rows = checkpointed(rows.drop("hashes", "bytes").join(named, "row"))
    groups = rows.groupBy("bytes", "name").agg(F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size"))
    return rows.join(groups, ["bytes", "name"]).select(
        F.col("id").alias(id), F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of all documents with exactly its text stays."""
    return group_copies(read_table(spark, root, "documents"))
