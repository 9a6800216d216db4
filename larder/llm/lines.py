"""Lines that repeat an earlier line of the corpus, word for word or with one word changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.state import checkpointed, read_table

MIN_WORDS = 5


def lines_of(docs: DataFrame, id: str, text: str) -> DataFrame:
    """All lines without the blanks around them: where they stand, and a hash as their name."""
    lines = docs.select(F.col(id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("no", "line"))
    lines = lines.select(F.struct("doc", "no").alias("at"), F.trim("line").alias("line"))
    return lines.withColumn("name", F.xxhash64("line"))


def word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def half_keys(line: Column, n: Column) -> list[Column]:
    """Keys of which two lines share one if one word's change, loss or addition turns one line into the other.

    Such an edit leaves either the first or the last words alone, up to half of the shorter line. A line doesn't know
    whether it is the shorter one, so it has keys for both lengths.
    """
    halves = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    words = [F.call_function("substring_index", line, F.lit(" "), size) for half in halves for size in (half, -half)]
    return [F.xxhash64(F.lit(k % 2), part) for k, part in enumerate(words)]


def deletions(lines: DataFrame) -> DataFrame:
    """A key for each line without its ``gap``-th word, and one for the whole line (gap 0).

    A key combines hashes of each word with its place. Words behind the gap move up by one, so running combinations
    from the front and from the back give all keys of a line in one pass, however long it is.
    """
    word = lines.select("name", F.posexplode("words").alias("i", "word"))
    before = Window.partitionBy("name").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("name").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)
    none, here, moved = F.lit(0).cast("bigint"), F.xxhash64("i", "word"), F.xxhash64(F.col("i") - 1, "word")
    parts = word.select("name", "i", here.alias("here"), moved.alias("moved"))
    parts = parts.withColumn("front", F.coalesce(F.bit_xor("here").over(before), none))
    parts = parts.withColumn("back", F.coalesce(F.bit_xor("moved").over(after), none))
    gaps = parts.select("name", (F.col("i") + 1).alias("gap"), F.col("front").bitwiseXOR(F.col("back")).alias("key"))
    return gaps.union(parts.groupBy("name").agg(F.lit(0), F.bit_xor("here")))


def without(words: Column, gap: Column) -> Column:
    return F.concat(F.slice(words, F.lit(1), gap - 1), F.slice(words, gap + 1, F.size(words)))


def near_lines(lines: DataFrame) -> DataFrame:
    """``name`` and ``earlier`` (a place) of each distinct line for which an earlier one is one word's edit away.

    Among lines that are equal without the same word, each is compared with the earliest only, as all are one edit
    apart. A line that equals a longer one without a word is compared with that one. So comparisons grow with the
    number of words, also where thousands of lines differ in one word.
    """
    keys = deletions(lines)
    shared = keys.groupBy("key").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low != high").select("key")
    keys = keys.join(checkpointed(shared), "key")
    keys = checkpointed(keys.join(lines.select("name", "first"), "name"))
    lead = keys.where("gap > 0").groupBy("key", "gap").agg(F.min(F.struct("first", "name")).alias("lead"), F.count("*").alias("n"))
    replaced = keys.join(checkpointed(lead.where("n > 1")), ["key", "gap"]).select("name", F.col("lead.name").alias("other"), "gap")
    whole = keys.where("gap = 0").select("key", F.col("name").alias("other"))
    shorter = keys.where("gap > 0").join(whole, "key").select("name", "other", "gap")
    pairs = replaced.union(shorter).where("name != other").distinct()
    a, b = (lines.select(F.col("name").alias(name), F.struct("words", "first").alias(side)) for name, side in (("name", "a"), ("other", "b")))
    rest = F.when(F.size("a.words") == F.size("b.words"), without(F.col("b.words"), F.col("gap"))).otherwise(F.col("b.words"))
    pairs = pairs.join(a, "name").join(b, "other").where(without(F.col("a.words"), F.col("gap")) == rest)
    later = F.when(F.col("a.first") > F.col("b.first"), F.col("name")).otherwise(F.col("other"))
    return pairs.groupBy(later.alias("name")).agg(F.min(F.least("a.first", "b.first")).alias("earlier"))


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line that an earlier line makes superfluous, by order of document id and line number.

    That is a line with the same words as an earlier one, however short, or with one word replaced, added or left out.
    An edit counts between lines of at least MIN_WORDS words only, so each pair is at least four fifths alike. Words
    are what stands between single spaces; blanks at a line's ends don't count, and lines of white space alone stay.
    Null texts have no lines; equal lines at the same place of rows that repeat an id both stay; a null id comes
    first; an empty table gives an empty result. Other columns are not read.

    Returns the id, ``line_no`` (from 0), ``keep_id`` and ``keep_line_no`` of the earlier line, and ``edits`` (0 or 1).
    """
    lines = lines_of(docs, id, text)
    counted = lines.where(F.col("line").rlike(r"\S")).withColumn("n", word_count(F.col("line")))
    keys = [F.when(F.col("n") >= MIN_WORDS, k).alias(f"k{i}") for i, k in enumerate(half_keys(F.col("line"), F.col("n")))]
    distinct = counted.select("name", "at", *keys).groupBy("name", "k0", "k1", "k2", "k3").agg(F.min("at").alias("first"))
    distinct = checkpointed(distinct)
    halves = distinct.where("k0 IS NOT NULL").select("name", F.explode(F.array_distinct(F.array("k0", "k1", "k2", "k3"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low != high")
    candidates = halves.join(checkpointed(shared.select("half")), "half").select("name").distinct().join(distinct.select("name", "first"), "name")
    texts = lines.join(candidates, "name").where(F.col("at") == F.col("first")).dropDuplicates(["name"])
    texts = checkpointed(texts.select("name", "first", "line"))
    near = near_lines(texts.select("name", "first", F.split("line", " ").alias("words")))
    known = checkpointed(distinct.select("name", "first").join(near, "name", "left"))
    found = lines.select("name", "at").join(known, "name").where((F.col("at") != F.col("first")) | F.col("earlier").isNotNull())
    keep = F.coalesce("earlier", "first")
    return found.select(
        F.col("at.doc").alias(id), F.col("at.no").alias("line_no"), keep["doc"].alias("keep_id"), keep["no"].alias("keep_line_no"), F.col("earlier").isNotNull().cast("int").alias("edits")
    )


def remove_lines(docs: DataFrame, found: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``found`` lists; documents that lose their last word go."""
    gone = found.groupBy(F.col(id).alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    joined = docs.join(gone, F.col(id) == F.col("_id"), "left")
    changed = joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
    return changed.where(F.col("_gone").isNull() | F.col(text).rlike(r"\S")).select(*docs.columns)


def superfluous_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one."""
    return repeated_lines(read_table(spark, root, "documents"))
