"""Document quality by a short list of weighted rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from larder.llm.state import checkpointed, read_table
from larder.llm.words import STEP, chunks, mix, split_words

KEEP_FROM = 0.3
BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
LETTER = UPPER | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
SYMBOL = (BYTES > 32) & (BYTES < 127) & ~LETTER & ~DIGIT & ~np.isin(BYTES, list(b".,;:'\"?-()"))
STATISTICS = (
    "n_words", "mean_word_bytes", "longest_word_share", "letter_share", "upper_share", "digit_share", "symbol_share",
    "symbol_word_share", "distinct_pair_share", "repeated_word_share", "line_bytes",
)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; shares of nothing are 0."""
    w = split_words(texts)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)

    size, n = np.diff(w.bounds).astype(float), np.diff(w.first).astype(float)
    length, text = w.stop - w.start, w.text_of_word()
    longest, kinds = np.zeros(len(n)), np.zeros(len(n))
    np.maximum.at(longest, text, length)
    pairs = np.concatenate((w.name[:1], w.name[1:] * STEP + w.name[:-1]))
    distinct = np.unique(mix(pairs + text.astype(np.uint64)), return_index=True)[1]
    np.add.at(kinds, text[distinct], 1)
    ends = w.data[w.stop - 1] if len(w.stop) else w.data[:0]
    again = np.zeros(len(text), bool)
    again[1:] = (w.name[1:] == w.name[:-1]) & (text[1:] == text[:-1])
    letters = per_text(LETTER[w.data], w.bounds)
    columns = (
        n, per_text(length, w.first) / np.maximum(n, 1), longest / np.maximum(size, 1), letters / np.maximum(size, 1),
        per_text(UPPER[w.data], w.bounds) / np.maximum(letters, 1), per_text(DIGIT[w.data], w.bounds) / np.maximum(size, 1),
        per_text(SYMBOL[w.data], w.bounds) / np.maximum(size, 1), per_text(SYMBOL[ends], w.first) / np.maximum(n, 1),
        kinds / np.maximum(n, 1), per_text(again, w.first) / np.maximum(n, 1), size / (per_text(w.data == 10, w.bounds) + 1),
    )
    return np.stack(columns, axis=1)


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """``docs`` with a further array column ``into``: the statistics of each whole text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                rows = statistics(part.column(text))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
                column = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, into])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(into, ArrayType(DoubleType()))]))


class Condition(NamedTuple):
    statistic: int
    above: bool
    limit: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """Weighted conjunctions; a text's score is the logistic function of the sum of those that hold."""

    base: float
    rules: list[tuple[float, Rule]]

    def score(self, statistics: Column) -> Column:
        total = reduce(lambda a, b: a + b, (F.when(holds(rule, statistics), weight).otherwise(0.0) for weight, rule in self.rules), F.lit(self.base))
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        named = (f"{w:+.2f} if " + " and ".join(f"{STATISTICS[c.statistic]} {'>' if c.above else '<='} {c.limit:.4g}" for c in rule) for w, rule in self.rules)
        return "\n".join([f"{self.base:+.2f}", *named])


def holds(rule: Rule, statistics: Column) -> Column:
    return reduce(lambda a, b: a & b, (c.column(statistics) for c in rule))


def tree_rules(node, path: Rule = ()) -> Iterator[Rule]:
    """Every path from the root of a decision tree to a node below it, as conditions."""
    if path:
        yield tuple(sorted(set(path)))
    if node.subtreeDepth():
        split = node.split()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            yield from tree_rules(child, (*path, Condition(split.featureIndex(), above, split.threshold())))


def learn_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit a rule ensemble on rows of ``statistics`` and ``label`` (0 or 1).

    Trees of a random forest propose rules; a logistic regression with an absolute penalty keeps few of them.
    Without rows of both labels the score is the one there is, or one half without rows.
    """
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble(0.0 if not n else 5.0 if good else -5.0, [])
    rows = labelled.select("statistics", array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))})
    if not rules:
        return RuleEnsemble(float(np.log(good / (n - good))), [])
    flags = F.array(*(holds(rule, F.col("statistics")).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50).fit(rows.select("label", array_to_vector(flags).alias("features")))
    return RuleEnsemble(float(lasso.intercept), [(float(w), rule) for w, rule in zip(lasso.coefficients.toArray(), rules) if w])


def score_documents(docs: DataFrame, labels: DataFrame, train: Column, id: str = "doc_id", text: str = "text", label: str = "quality", max_labelled: int = 50_000) -> DataFrame:
    """``docs`` with ``score``, how likely label 1 is for each whole text, and ``predicted``: 1 from KEEP_FROM on.

    The rules are learned from at most about ``max_labelled`` labelled rows for which ``train`` (a condition on the
    id) holds, chosen by a hash of the id. Null labels and ids teach nothing; of rows that repeat an id each counts.
    A null text is empty, and empty texts get a score too. Columns of ``docs`` named score or predicted are replaced.
    """
    docs = docs.drop("score", "predicted")
    known = labels.where(train & F.col(label).isNotNull()).select(F.col(id).alias("id"), F.col(label).alias("label"))
    share = max_labelled / max(max_labelled, known.count())
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1e6)
    # The labels are few by now, so they go to the texts.
    taught = with_statistics(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id"))
    rules = learn_rules(checkpointed(taught.select("statistics", "label")))
    own = "statistics" + "_" * max(map(len, docs.columns))  # longer than any name in use
    scored = with_statistics(docs, text, own).withColumn("score", rules.score(F.col(own))).drop(own)
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def held_out(id: str = "doc_id") -> Column:
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, root, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
