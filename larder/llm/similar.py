"""Documents that share most of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected
from larder.llm.state import checkpointed, read_table
from larder.llm.words import STEP, Words, chunks, mix, powers, split_words, window_names

SHINGLE = 5
MIN_JACCARD = 0.8
# A pair at the threshold agrees on all hashes of some band with a chance above 0.9999.
BANDS, BAND_HASHES = 20, 4
HASHES = BANDS * BAND_HASHES
FACTORS = np.random.default_rng(5).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Pairs are dropped once their chance of reaching the threshold falls below this, looked at after every few hashes.
TOLERANCE = 1e-5
LOOK_EVERY = 8
# Texts that a task compares come in blocks of about this many characters; each row counts some for its hashes.
BLOCK_CHARS, ROW_CHARS = 8 << 20, 512


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's windows of SHINGLE words and the text of each; a shorter text is one shingle."""
    text = w.text_of_word()
    size = np.diff(w.first)
    full = np.flatnonzero(w.first[text + 1] - np.arange(len(text)) >= SHINGLE)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    whole = [mix(np.sum(w.name[w.first[i] : w.first[i + 1]] * powers(STEP, int(size[i])), keepdims=True, dtype=np.uint64))[0] for i in short]
    names = np.concatenate((window_names(w.name, SHINGLE)[full], np.array(whole, np.uint64)))
    owner = np.concatenate((text[full], short))
    order = np.argsort(owner, kind="stable") if len(short) else slice(None)
    return names[order], owner[order]


def signatures(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, but with two hashes of the word sequence, the MinHash values and a key for each band.

    They are null for texts without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                w = split_words(part.column("text"))
                names, owner = shingles(w)
                texts, begin = np.unique(owner, return_index=True)
                values = np.empty((len(texts), HASHES), np.uint32)
                place = np.arange(len(w.name)) - w.first[w.text_of_word()]
                whole = [np.zeros(0, np.uint64)] * 2
                if len(texts):
                    for k, factor in enumerate(FACTORS):
                        values[:, k] = np.minimum.reduceat((names * factor) >> np.uint64(32), begin)
                    whole = [np.add.reduceat(w.name * powers(base, int(place.max()) + 1)[place], w.first[texts]) for base in (STEP, FACTORS[0])]
                bands = values.reshape(-1, BANDS, BAND_HASHES).astype(np.uint64) * powers(STEP, BAND_HASHES + 1)[1:]
                bands = mix(bands.sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
                columns = [*(pa.array(x.view(np.int64)) for x in whole), pa.array([v.tobytes() for v in values], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))]
                row, wordless = np.zeros(part.num_rows, np.int64), np.ones(part.num_rows, bool)
                row[texts], wordless[texts] = np.arange(len(texts)), False
                row = pa.array(row, mask=wordless)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "mark", "size")), *(c.take(row) for c in columns)],
                    ["id", "mark", "size", "words1", "words2", "hashes", "bands"],
                )

    return docs.mapInArrow(sign, "id bigint, mark bigint, size bigint, words1 bigint, words2 bigint, hashes binary, bands array<bigint>")


def fewest_matches(threshold: float) -> dict[int, int]:
    """After how many hashes, how many have to be equal for the pair to stay.

    With every similarity equally likely beforehand, m equal values of n leave a chance of P(Binomial(n + 1, threshold)
    <= m) that the similarity reaches the threshold.
    """
    out = {}
    for n in range(LOOK_EVERY, HASHES + 1, LOOK_EVERY):
        chance = np.cumsum([comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m) for m in range(n + 1)])
        out[n] = int(np.searchsorted(chance, TOLERANCE))
    return out


def links_within(names: np.ndarray, owner: np.ndarray, values: np.ndarray, later: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """How many others each text is linked to, and the first text that its links reach.

    Text i is compared with the texts from later[i] on. MinHash values are compared a few at a time, and pairs without a
    real chance go. The rest is verified exactly. Shingles that most texts have count where they are missing instead, which
    leaves the differences between two sets as they are and makes near copies short.
    """
    n, least = len(values), fewest_matches(threshold)
    _, code = np.unique(names, return_inverse=True)
    width = int(code.max()) + 1
    sets = np.unique(owner * width + code)
    size = np.bincount(sets // width, minlength=n)
    common = np.flatnonzero(np.bincount(sets % width) * 2 > n)
    sets = np.setxor1d(sets, (np.arange(n)[:, None] * width + common).ravel(), assume_unique=True)
    first = np.searchsorted(sets, np.arange(n + 1) * width)
    sets %= width
    count, root, marked = np.zeros(n, np.int64), np.arange(n), np.zeros(width, bool)
    for i in range(n):
        alive = np.arange(later[i], n)
        equal = np.zeros(len(alive), np.int64)
        for k, needed in least.items():
            new = slice(k - LOOK_EVERY, k)
            equal += (values[alive, new] == values[i, new]).sum(1)
            stay = equal >= needed
            alive, equal = alive[stay], equal[stay]
            if not len(alive):
                break
        if not len(alive):
            continue
        own, length = sets[first[i] : first[i + 1]], first[alive + 1] - first[alive]
        pair = np.repeat(np.arange(len(alive)), length)
        at = np.arange(len(pair)) + np.repeat(first[alive] - np.cumsum(length) + length, length)
        marked[own] = True
        both = np.bincount(pair, marked[sets[at]], len(alive))
        marked[own] = False
        apart, total = len(own) + length - 2 * both, size[i] + size[alive]
        linked = alive[total - apart >= threshold * (total + apart)]
        count[i] += len(linked)
        count[linked] += 1
        roots = np.unique(root[np.append(linked, i)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return count, root


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by unit, in tables that hold all rows of their units."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column("unit")[-1]
        cut = pc.index(batch.column("unit"), last).as_py()
        if held and (cut or held[-1].column("unit")[-1] != last) or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def compared(texts: DataFrame, threshold: float) -> DataFrame:
    """For each text of a unit: its number of links there, and a text that it is connected with (or itself)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            unit = table.column("unit").combine_chunks().dictionary_encode()
            unit = (unit.combine_chunks() if isinstance(unit, pa.ChunkedArray) else unit).indices.to_numpy()
            words = np.stack([table.column(c).to_numpy() for c in ("words1", "words2")], 1)
            # A row stored twice is one text; its copies are next to each other.
            new = np.append(True, (unit[1:] != unit[:-1]) | (words[1:] != words[:-1]).any(1))
            table, unit, words = table.filter(pa.array(new)), unit[new], words[new]
            block = table.column("block").to_numpy()
            values = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint32).reshape(-1, HASHES)
            names, owner = shingles(split_words(table.column("text")))
            bounds = np.append(np.flatnonzero(np.append(True, unit[1:] != unit[:-1])), len(unit))
            count, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
            for a, b in zip(bounds[:-1], bounds[1:]):
                later = np.arange(1, b - a + 1)
                if table.column("across")[int(a)].as_py():
                    later = np.where(block[a:b] == block[a], np.searchsorted(block[a:b], block[a], side="right"), b - a)
                x, y = np.searchsorted(owner, (a, b))
                count[a:b], near = links_within(names[x:y], owner[x:y] - a, values[a:b], later, threshold)
                root[a:b] = near + a
            columns = [words[:, 0], words[:, 1], words[root, 0], words[root, 1], count]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["words1", "words2", "near1", "near2", "n_links"])

    return texts.mapInArrow(compare, "words1 bigint, words2 bigint, near1 bigint, near2 bigint, n_links bigint")


def neighbourhoods(texts: DataFrame) -> DataFrame:
    """Texts that equal bands connect, however indirectly; every similar pair stands in one neighbourhood."""
    members = texts.select("key", F.explode("bands").alias("bucket"))
    first = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("key").alias("place"), "key"))["key"].alias("first"), F.count("*").alias("n"))
    meetings = members.join(first.where("n > 1"), "bucket").where("key != first").select("key", "first").distinct()
    return connected(meetings, "key", "first").select(F.col("id").alias("key"), F.col("component_id").alias("area"))


def in_units(texts: DataFrame) -> DataFrame:
    """Texts by the unit of work in which they are compared: a neighbourhood, or two blocks of a large one."""
    blocks = texts.groupBy("area").agg(F.ceil(F.sum(F.col("size") + ROW_CHARS) / BLOCK_CHARS).cast("int").alias("blocks"))
    placed = texts.join(blocks, "area").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = F.concat_ws(" ", "area.words1", "area.words2", F.least("block", "other"), F.greatest("block", "other"))
    # A block's own unit is met once; in the others it faces one further block.
    return placed.select("id", "mark", "words1", "words2", "hashes", "block", (F.col("block") != F.col("other")).alias("across"), unit.alias("unit"))


def group_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = MIN_JACCARD) -> DataFrame:
    """Classes of documents that links of at least ``threshold`` connect.

    Texts with the same words in the same order are compared as one. Texts that agree in a band of MinHash values are
    neighbours, and each neighbourhood is compared in one task, or in blocks of bounded size where it is large. There,
    pairs are dropped as soon as their MinHash values make enough similarity improbable; the rest is verified on the
    shingles of the whole texts. Only counts and one connection for each text leave a task, never its pairs.

    Null texts and texts without words are classes of their own, and so are rows without an id. Rows that repeat an id
    are judged each by its own text. An empty table gives an empty result; other columns are not read.

    Returns per row: the id, ``class_id`` (the smallest id of its class), ``n_links`` (different texts that are similar
    to its own) and ``kept`` (id = class_id).
    """
    docs = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    docs = docs.withColumn("text", F.when(F.col("id").isNotNull(), F.col("text")))
    docs = docs.select("id", "text", F.xxhash64("text").alias("mark"), F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("size"))
    key = F.struct("words1", "words2").alias("key")
    signed = checkpointed(signatures(docs))
    texts = checkpointed(signed.where("words1 is not null").dropDuplicates(["words1", "words2"]).select("*", key))
    near = texts.drop("bands").join(neighbourhoods(texts), "key")
    units = in_units(near).join(docs.select("id", "mark", "text"), ["id", "mark"])
    units = units.select("unit", "across", "block", "words1", "words2", "hashes", "text")
    units = units.repartition("unit").sortWithinPartitions("unit", "block", "words1", "words2")
    found = checkpointed(compared(units, threshold))
    classes = connected(found.select(key, F.struct(F.col("near1").alias("words1"), F.col("near2").alias("words2")).alias("near")), "key", "near")
    counts = found.groupBy(key).agg(F.sum("n_links").alias("n_links"))
    # The smallest id of each text, then of each class; only then do the rows learn their class.
    firsts = signed.where("words1 is not null").groupBy(key).agg(F.min("id").alias("first"))
    classes = firsts.join(classes.withColumnRenamed("id", "key"), "key")
    least = classes.groupBy("component_id").agg(F.min("first").alias("class_id"))
    known = firsts.join(classes.join(least, "component_id").select("key", "class_id"), "key", "left").join(counts, "key", "left")
    known = known.select("key.*", F.coalesce("class_id", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    result = signed.select("id", "words1", "words2").join(known, ["words1", "words2"], "left")
    result = result.select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return result.select(F.col("id").alias(id), "class_id", "n_links", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the class of documents that are at least four fifths like it, and which of them stays."""
    return group_similar(read_table(spark, root, "documents"))
