"""Phrases whose words stand together more often than chance, for each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larder.llm.state import checkpointed, read_table
from larder.llm.words import BYTE_VALUE, STEP, chunks, mix, powers, text_bytes

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# Share of the documents that proposes phrases, and how far its threshold lies below the proportional one.
SAMPLE = 0.1
SAMPLE_MARGIN = 0.4
# Proposed phrases are kept as marks in this many bits: 8 MB, however many there are.
MARK_BITS = 26
# Text that is read at a time; each byte takes some thirty bytes of memory.
CHUNK_BYTES = 2 << 20

BREAKS = b".,;:!?\n\v\f\r"
BREAK, SPACE = 10, 32
# The end of a text. READ_AS gives no byte this value, and like spaces it counts nothing in a hash.
END = 11
# Each byte as phrases read it: A-Z in lower case, any end of a piece as a line feed, a tab as a space.
READ_AS = np.arange(256, dtype=np.uint8)
READ_AS[ord("A") : ord("Z") + 1] += 32
READ_AS[list(BREAKS)] = BREAK
READ_AS[ord("\t")] = SPACE
# What undoes a multiplication by STEP.
BACK = np.uint64(pow(int(STEP), -1, 2**64))
# Values of bytes for a second hash.
CHECK_VALUE = mix(BYTE_VALUE)

# Names come second, so that the zeros of unproposed phrases lie together and take little room in a shuffle.
NAMED = "check bigint, name bigint, n bigint, place bigint"
WRITTEN = "lang string, words int, phrase string, check bigint, name bigint, n bigint"


class Marks:
    """A set of phrase names in fixed memory. It may hold names that nobody added, but never lacks one."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << (MARK_BITS - 6), np.uint64) if bits is None else bits

    def holds(self, names: np.ndarray) -> np.ndarray:
        at = names >> np.uint64(64 - MARK_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    def with_names(self, phrases: DataFrame) -> Marks:
        """These marks and those of ``phrases``, combined by Spark into at most one row for each 64 bits."""
        at = F.shiftrightunsigned("name", 64 - MARK_BITS)
        word = F.shiftright(at, 6).cast("int").alias("word")
        found = phrases.groupBy(word).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(name, {64 - MARK_BITS}) & 63 as int))")).alias("bits")).toArrow()
        bits = self.bits.copy()
        bits[found.column("word").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
        return Marks(bits)


class Words(NamedTuple):
    """Words of many texts, as stretches of ``data``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    name: np.ndarray  # 64-bit hash of each word
    check: np.ndarray  # another one, independent of the first
    place: np.ndarray  # 16-bit hash of the text that each word stands in
    joined: np.ndarray  # whether the next word stands in the same piece


def read_words(texts: pa.Array) -> Words:
    raw, bounds = text_bytes(texts)
    data = np.insert(READ_AS[raw], bounds[1:], END)
    doubled = (data[1:] == SPACE) & (data[:-1] == SPACE)
    if doubled.any():
        data = data[np.append(True, ~doubled)]
    edges = np.flatnonzero(np.diff((data != SPACE) & (data != BREAK) & (data != END), prepend=False))
    start, stop = edges[::2], edges[1::2]
    if not len(start):
        none = np.zeros(0, np.uint64)
        return Words(data, start, stop, none, none, none, np.zeros(0, bool))
    # Bytes are weighted by their place in data, and each sum is divided by the weight of its first place.
    weight, back = powers(STEP, len(data)), powers(BACK, len(data))[start]
    name, check = (mix(np.add.reduceat(value[data] * weight, start) * back) for value in (BYTE_VALUE, CHECK_VALUE))
    text = np.searchsorted(np.flatnonzero(data == END), start)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.repeat(mix(np.add.reduceat(name, first)) >> np.uint64(48), np.diff(np.append(first, len(start))))
    return Words(data, start, stop, name, check, place, np.append((start[1:] == stop[:-1] + 1) & (data[stop[:-1]] == SPACE), False))


def slices(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The stretches of ``data`` from each start to its stop, as strings."""
    bounds = np.concatenate(([0], np.cumsum(stop - start)))
    place = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], stop - start)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data[place])]).cast(pa.string())


def reached_phrases(words: Words, lang: str, sizes: range, proposed: Marks, missed: Marks | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Size, first words, names, second hashes and whether proposed, of the phrases that proposed ones reach in texts of one language.

    These are phrases whose parts without the first and without the last word are proposed. With ``missed``, they are
    instead the missed ones and the longer phrases around them that weren't reached so.
    """
    tongue = np.frombuffer(lang.encode() + b"\0", np.uint8).astype(np.uint64)
    seed = mix((tongue * powers(STEP, len(tongue))).sum(keepdims=True))
    # For the phrase of each size that begins at each word: whether it stands in one piece, its hash, whether it is
    # proposed, and whether it holds a missed one.
    whole, total = np.ones(len(words.start), bool), np.zeros(len(words.start), np.uint64)
    second = total
    known, opened = np.ones(len(words.start) + 1, bool), np.zeros(len(words.start) + 1, bool)
    for size in range(1, sizes.stop):
        n = len(words.start) - size + 1
        if n < 1:
            return
        whole = whole[:n] & words.joined[size - 2 : size - 2 + n] if size > 1 else whole
        total = total[:n] * STEP + words.name[size - 1 :]
        second = second[:n] * STEP + words.check[size - 1 :]
        names = mix(total ^ seed)
        reached = whole & known[:n] & known[1 : n + 1]
        known = np.zeros(n, bool)
        known[reached] = proposed.holds(names[reached])
        wanted = reached
        if missed is not None:
            around = whole & (opened[:n] | opened[1 : n + 1])
            found = reached & ~known & missed.holds(names)
            opened = around | found
            wanted = (around & ~reached) | found
        if size in sizes:
            at = np.flatnonzero(wanted)
            yield size, at, names[at], (mix(second[at] ^ seed) >> np.uint64(32)) | np.uint64(1), known[at]


def in_each_language(batches: Iterator[pa.RecordBatch], count: Callable[[Words, str], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``count`` finds in the words of each chunk of text and language."""
    for batch in batches:
        for part in chunks(batch, "text", CHUNK_BYTES):
            langs = part.column("lang")
            for lang in langs.unique().to_pylist():
                words = read_words(part.filter(pc.equal(langs, lang)).column("text"))
                if len(words.start):
                    yield from count(words, lang)


def count_names(docs: DataFrame, sizes: range, proposed: Marks, missed: Marks | None = None) -> DataFrame:
    """How often each proposed phrase occurs and each one on their border, by 64-bit name.

    The border are phrases that are reached but not proposed. They are many and mostly rare, so they go by name alone,
    with a ``check`` of 0. Proposed ones are told apart by a second hash as well, and ``place`` names a text that holds
    the phrase. With ``missed``, all phrases are counted like proposed ones.
    """
    context = docs.sparkSession.sparkContext
    sent, opening = context.broadcast(proposed.bits), context.broadcast(missed.bits) if missed else None

    def rows(check: np.ndarray, name: np.ndarray, n: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (check, name, n, place)], ["check", "name", "n", "place"])

    def count(words: Words, lang: str) -> Iterator[pa.RecordBatch]:
        for _, at, names, checks, known in reached_phrases(words, lang, sizes, Marks(sent.value), Marks(opening.value) if opening else None):
            told = known if opening is None else np.ones(len(at), bool)
            name, n = np.unique(names[~told], return_counts=True)
            yield rows(np.zeros_like(name), name, n, np.zeros_like(name))
            name, first, n = np.unique(names[told], return_index=True, return_counts=True)
            first = np.flatnonzero(told)[first]
            yield rows(checks[first], name, n, words.place[at[first]])

    counts = docs.mapInArrow(lambda batches: in_each_language(batches, count), NAMED)
    return counts.groupBy("check", "name").agg(F.sum("n").alias("n"), F.min("place").alias("place"))


def write_phrases(docs: DataFrame, sizes: range, found: DataFrame) -> DataFrame:
    """The text of each found phrase, and the number of all words as the phrase of size 0.

    A phrase is written only where its ``place`` is, not by every task that meets it, so the rows are about as many as
    the phrases. The marks of places may hold a few others, which the caller drops by name.
    """
    context = docs.sparkSession.sparkContext
    pairs = [name.bitwiseXOR(F.shiftleft("place", 48)) for name in (F.col("name"), F.shiftleft("name", MARK_BITS))]
    places = [Marks().with_names(found.select(pair.alias("name"))).bits for pair in pairs]
    sent, sent_places = context.broadcast(Marks().with_names(found).bits), context.broadcast(places)

    def rows(lang: str, size: int, phrase: pa.Array, check: np.ndarray, name: np.ndarray, n: int) -> pa.RecordBatch:
        columns = [pa.array([lang] * len(phrase), pa.string()), pa.array(np.full(len(phrase), size, np.int32)), phrase]
        columns += [pa.array(check.view(np.int64)), pa.array(name.view(np.int64)), pa.array(np.full(len(phrase), n))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "check", "name", "n"])

    def write(words: Words, lang: str) -> Iterator[pa.RecordBatch]:
        none = np.zeros(1, np.uint64)
        yield rows(lang, 0, pa.array([""]), none, none, len(words.start))
        one, two = (Marks(bits) for bits in sent_places.value)
        for size, at, names, checks, known in reached_phrases(words, lang, sizes, Marks(sent.value)):
            place = words.place[at] << np.uint64(48)
            here = np.flatnonzero(known & one.holds(names ^ place) & two.holds((names << np.uint64(MARK_BITS)) ^ place))
            here = here[np.unique(names[here], return_index=True)[1]]
            first = at[here]
            yield rows(lang, size, slices(words.data, words.start[first], words.stop[first + size - 1]), checks[here], names[here], 0)

    return docs.mapInArrow(lambda batches: in_each_language(batches, write), WRITTEN)


def propose(docs: DataFrame, min_count: int, max_words: int, sample: float) -> Marks:
    """Phrases that a sample of the documents holds often enough, found word by word."""
    part = checkpointed(docs.sample(sample, seed=11))
    enough, marks = max(2, round(min_count * sample * SAMPLE_MARGIN)), Marks()
    for size in range(1, max_words + 1):
        often = checkpointed(count_names(part, range(size, size + 1), marks).where(F.col("n") >= enough).select("name"))
        if often.isEmpty():
            break
        marks = marks.with_names(often)
    return marks


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, sample: float = SAMPLE) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more, with exact counts.

    ``docs`` has the columns ``lang`` and ``text``, without nulls. A sample proposes phrases; one pass over all
    documents counts these and their border. A phrase of the border that turns out frequent may stand in longer frequent
    ones that nobody counted. Each of these holds such a phrase, so a further pass that counts all longer phrases around
    them closes the search. The sample decides only whether that pass is needed, never the result.

    Phrases on the border go by 64-bit names, which keeps the many rare ones small. Should two share a name, they can
    only seem too frequent, and the further pass counts them apart. All others are told apart by 96 bits. (Within one
    chunk of text, equal names are taken for equal phrases.) At last each frequent phrase is written once.
    """
    sizes, marks = range(1, max_words + 1), propose(docs, min_count, max_words, sample)
    counted = checkpointed(count_names(docs, sizes, marks).where(F.col("n") >= min_count))
    found, missed = counted.where("check != 0"), counted.where("check = 0")
    if not missed.isEmpty():
        found = found.union(checkpointed(count_names(docs, sizes, marks, Marks().with_names(missed)).where(F.col("n") >= min_count)))
    written = checkpointed(write_phrases(docs, sizes, found))
    total = written.where("words = 0").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    phrases = written.where("words > 0").drop("n").distinct().join(found, ["check", "name"])
    return checkpointed(total.union(phrases.select("lang", "words", "phrase", "n")))


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, sample: float = SAMPLE
) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Words are runs without spaces and tabs, in lower case for A-Z; phrases don't cross ``.,;:!?`` or line ends. A
    phrase of two words or more that occurs ``a`` times is cut in two at each place; with ``l`` and ``r`` occurrences of
    the parts among ``n`` words, the score of the cut is ``floor(1000 * a * n / (l * r))``. The cut with the lowest score
    counts (ties: the first). Phrases that only ever occur inside one longer phrase are left out.

    A null text is empty, a null language is ``und``. Repeated rows count each time, an empty table gives no rows, and
    other columns are not read. Texts of any length count whole.

    Returns for each language its first ``top`` phrases: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``,
    by score and ``a`` from high to low, then by phrase.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = frequent_phrases(rows, min_count, max_words, sample)
    total = found.where("words = 0").select("lang", F.col("n").alias("total"))
    counts = found.where("words > 0")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")

    def part(alias: str, n: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(alias), F.col("n").alias(n))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang")
    exact = {c: F.col(c).cast(DecimalType(19, 0)) for c in ("a", "l", "r", "total")}
    score = F.call_function("div", exact["a"] * exact["total"] * 1000, exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "total")).alias("best"))
    # A longer phrase that is as frequent makes every phrase between the two as frequent, so one word more is enough.
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = phrases.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    free = scored.join(longer, ["lang", "phrase"], "left").where("inside is null or inside < a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", F.col("best.total").alias("n"), "best.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of all documents whose words attract each other most, for each language."""
    return collocations(read_table(spark, root, "documents"))
