"""The language of a text, by how briefly each language's statistics can encode it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.state import read_table
from larder.llm.words import chunks, text_bytes

UNKNOWN = "und"
SYMBOLS = 64
COUNTS = "lang string, gram int, n bigint"


def symbol_table(frequency: np.ndarray) -> np.ndarray:
    """A symbol for each byte: the commonest bytes have their own, all others share the last."""
    symbol = np.full(256, SYMBOLS - 1, np.int32)
    symbol[np.argsort(-frequency, kind="stable")[: SYMBOLS - 1]] = np.arange(SYMBOLS - 1)
    return symbol


def grams(data: np.ndarray, bounds: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """For each byte, the number of the triple that it ends; texts begin as if after two line feeds."""
    s = symbol[data]
    one, two = np.roll(s, 1), np.roll(s, 2)
    begin = bounds[:-1][np.diff(bounds) > 0]
    one[begin] = two[begin] = symbol[10]
    second = begin + 1
    two[second[second < len(s)]] = symbol[10]
    # A text of one byte is followed by another text's first byte, whose context is set again here.
    two[begin] = symbol[10]
    return (two * SYMBOLS + one) * SYMBOLS + s


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits to encode each symbol after each two others, by prediction by partial matching.

    ``counts[a, b, c]`` says how often c followed a, b. A context that has been seen n times with t different
    followers gives a follower seen k times k / (n + t), and leaves t / (n + t) to the next shorter context; below
    the empty context all symbols are equal.
    """
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        n, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        with np.errstate(invalid="ignore", divide="ignore"):
            p = np.where(n > 0, (seen + kinds * p) / (n + kinds), p)
    return -np.log2(p)


class LanguageModel:
    """Frozen statistics of each language: ``bits[gram, language]``."""

    def __init__(self, languages: list[str], symbol: np.ndarray, bits: np.ndarray):
        self.languages, self.symbol, self.bits = languages, symbol, bits.astype(np.float32)

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """The exact code length of each text in each language."""
        data, bounds = text_bytes(texts)
        total = np.zeros((len(data) + 1, len(self.languages)))
        np.cumsum(self.bits[grams(data, bounds, self.symbol)], axis=0, dtype=np.float64, out=total[1:])
        return total[bounds[1:]] - total[bounds[:-1]]


def learn_languages(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", docs_per_language: int = 5000) -> LanguageModel:
    """Count byte contexts in about ``docs_per_language`` documents of each language, chosen by a hash of the id."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = {r[0]: min(1.0, docs_per_language / r[1]) for r in rows.groupBy(F.col(lang)).count().collect()}
    languages = sorted(share)
    if not languages:
        return LanguageModel([], np.zeros(256, np.int32), np.zeros((SYMBOLS**3, 0)))
    draw = F.pmod(F.xxhash64(F.col(id)), F.lit(1_000_000)) / 1e6
    wanted = F.element_at(F.create_map(*(F.lit(x) for pair in share.items() for x in pair)), F.col(lang))
    sample = rows.where(draw < wanted).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def counted(number, size: int) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(languages), size), np.int64)
            for batch in batches:
                names = np.array(batch.column(0).to_pylist(), object)
                for k, name in enumerate(languages):
                    total[k] += np.bincount(number(*text_bytes(batch.column(1).filter(pa.array(names == name)))), minlength=size)
            k, gram = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([languages[i] for i in k], pa.string()), pa.array(gram, pa.int32()), pa.array(total[k, gram])], ["lang", "gram", "n"])

        return sample.mapInArrow(count, COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    frequency = np.zeros(256, np.int64)
    for row in counted(lambda data, _: data, 256).groupBy("gram").agg(F.sum("n")).collect():
        frequency[row[0]] = row[1]
    symbol = symbol_table(frequency)
    counts = np.zeros((len(languages), SYMBOLS**3), np.int64)
    found = counted(lambda data, bounds: grams(data, bounds, symbol), SYMBOLS**3).toPandas()
    counts[found.lang.map({name: k for k, name in enumerate(languages)}).to_numpy(), found.gram.to_numpy()] = found.n.to_numpy()
    bits = [code_lengths(c.reshape(SYMBOLS, SYMBOLS, SYMBOLS)).ravel() for c in counts]
    return LanguageModel(languages, symbol, np.stack(bits, axis=1))


def identify_languages(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language whose statistics encode each whole text in the fewest bits, and its share of the belief.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model knows no
    language. Equal lengths go to the first language by name. Rows stay as they are, repeated ones too; columns
    other than the id and the text are not read.

    Returns the id, ``lang_pred`` and ``score`` (0 to 1).
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                known = part.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                names, scores = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if model.languages:
                    bits = model.text_bits(part.column(1))
                    best = bits.argmin(1)
                    belief = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                    names[known], scores[known] = np.array(model.languages, object)[best[known]], belief[known]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), letters.alias("letters"))
    kind = docs.schema[id].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
