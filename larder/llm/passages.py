"""Removal of passages that already stand in an earlier document.

Every text is reduced to symbols that are named alike wherever the same words stand: runs of one word, then pairs of
neighbours, in two rounds. Where symbols begin depends on a few words around only, so two equal windows of words hold
equal symbols inside. Phrases at those places are compared over the whole corpus first; only windows whose phrases all
occur elsewhere are then compared themselves.

Documents are read in packs of a few megabytes. A pack asks each bucket about its sorted, distinct keys and gets one
bit for each in return, so a passage in millions of documents costs one key for each pack.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm.state import read_table
from larder.llm.words import STEP, Words, chunks, mix, split_words, window_names

WINDOW = 13
PACK_BYTES = 4 << 20
PACKS_PER_BUCKET = 4
RUN = 3
ROUNDS = 2
PHRASE = 5
# Symbols have up to 4 words, and whether one begins at a word depends on the 5 words before and 4 from there on. So
# of these places in any window one begins a symbol, and the same ones do in every copy of the window.
INSIDE = (5, 9)
LAST_ID = np.iinfo(np.int64).max


def symbol_starts(name: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Word indices where symbols begin, after ROUNDS of naming pairs."""
    if not len(name):
        return np.zeros(0, np.int64)
    new = np.concatenate(([True], (name[1:] != name[:-1]) | (text[1:] != text[:-1])))
    run = np.diff(np.append(np.flatnonzero(new), len(name)))
    in_run = np.repeat(run >= RUN, run)  # a run is one symbol that may be entered at any of its words
    at, symbol = np.arange(len(name)), name
    for k in range(ROUNDS):
        left = mix(symbol + np.uint64(k)) % np.uint64(2) == 0
        free = ~in_run[at]
        pair = left[:-1] & ~left[1:] & free[:-1] & free[1:] & (text[at[:-1]] == text[at[1:]])
        first = np.flatnonzero(pair)
        symbol = symbol.copy()
        symbol[first] = mix(symbol[first] * STEP + symbol[first + 1])
        stay = np.ones(len(at), bool)
        stay[first + 1] = False
        at, symbol = at[stay], symbol[stay]
    return at


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of keys of equal width."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


class Pack:
    """Documents that are read together, with what is known of their words so far."""

    def __init__(self, docs: pa.Table, answers: pa.Table | None, buckets: int):
        self.number, self.buckets = docs.column("pack")[0].as_py(), buckets
        self.answers = sorted(answers.select(["step", "bucket", "bits"]).to_pylist(), key=lambda r: (r["step"], r["bucket"])) if answers else []
        self.ids = docs.column("id").fill_null(LAST_ID).to_numpy()
        parts = [split_words(part.column("text")) for part in chunks(docs, "text")]
        self.name = np.concatenate([p.name for p in parts])
        counts = np.concatenate([np.diff(p.first) for p in parts])
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.left = self.first[self.text + 1] - np.arange(len(self.name))  # words from each to its text's end

    def answer(self, step: int, keys: int) -> np.ndarray:
        bits = [np.unpackbits(np.frombuffer(r["bits"][1:], np.uint8))[: -r["bits"][0] or None] for r in self.answers if r["step"] == step]
        found = np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)
        assert len(found) == keys, "answers don't match the keys asked for"
        return found

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where phrases begin, their distinct keys, and each one's place there."""
        at = symbol_starts(self.name, self.text)
        at = at[self.left[at] >= PHRASE]
        keys, which = np.unique(window_names(self.name, PHRASE)[at], return_inverse=True)
        return at, keys, which

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where windows begin that may stand elsewhere, their distinct keys, each one's place, and each key's first id."""
        at, keys, which = self.phrases()
        known = np.zeros((2, len(self.name) + 1), np.int32)
        known[0, at + 1] = 1
        known[1, at + 1] = (self.answer(0, len(keys)) | (np.bincount(which, minlength=len(keys)) > 1))[which]
        known = np.cumsum(known, axis=1, dtype=np.int32)
        begin = np.flatnonzero(self.left >= WINDOW)
        there, shared = known[:, begin + INSIDE[1]] - known[:, begin + INSIDE[0]]
        begin = begin[there == shared]
        keys, which = np.unique(window_names(self.name, WINDOW)[begin], return_inverse=True)
        first = np.full(len(keys), LAST_ID)
        np.minimum.at(first, which, self.ids[self.text[begin]])
        return begin, keys, which, first

    def ask(self, keys: np.ndarray, ids: np.ndarray) -> pa.Table:
        """One row for each bucket with keys; bytes of equal rank stand together, as they compress well so."""
        bucket = bucket_of(keys, self.buckets)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        columns = [[columnwise(x[a:b]) for a, b in zip(cuts, [*cuts[1:], len(keys)])] for x in (keys, ids)]
        return pa.table({"bucket": pa.array(bucket[cuts], pa.int64()), "pack": pa.array([self.number] * len(cuts), pa.int64()), "keys": pa.array(columns[0], pa.binary()), "ids": pa.array(columns[1], pa.binary())})

    def removed(self) -> np.ndarray:
        """Which words are covered by a window that begins in an earlier document too."""
        begin, keys, which, first = self.windows()
        repeated = begin[self.answer(1, len(keys))[which] | (first[which] < self.ids[self.text[begin]])]
        change = np.zeros(len(self.name) + 1, np.int64)
        change[repeated] += 1
        change[repeated + WINDOW] -= 1
        return np.cumsum(change)[:-1] > 0


def columnwise(numbers: np.ndarray) -> bytes:
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def rowwise(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def bits(flags: np.ndarray) -> bytes:
    """The flags as bits, after a byte that says how many bits at the end mean nothing."""
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def answers_of(step: int) -> Callable[[pa.Table], pa.Table]:
    """For each key asked about in a bucket: does it stand in another pack too (step 0), or with a lower id (step 1)?"""

    def answer(asked: pa.Table) -> pa.Table:
        keys = [rowwise(k, np.uint64) for k in asked.column("keys").to_pylist()]
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        if step:
            ids = np.concatenate([rowwise(x, np.int64) for x in asked.column("ids").to_pylist()])
            first = np.full(len(distinct), LAST_ID)
            np.minimum.at(first, which, ids)
            found = first[which] < ids
        else:
            found = (np.bincount(which) > 1)[which]
        parts = np.split(found, np.cumsum([len(k) for k in keys])[:-1])
        n = asked.num_rows
        return pa.table({"pack": asked.column("pack"), "step": pa.array([step] * n, pa.int32()), "bucket": asked.column("bucket"), "bits": pa.array([bits(p) for p in parts], pa.binary())})

    return answer


def cut_words(texts: pa.Array, removed: np.ndarray) -> pa.Array:
    """The texts without some words and the white space behind them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    w: Words = split_words(texts)
    text = w.text_of_word()
    end = np.minimum(np.append(w.start[1:], len(w.data)), w.bounds[text + 1])
    change = np.zeros(len(w.data) + 1, np.int8)
    change[w.start[removed]] += 1
    change[end[removed]] -= 1
    keep = np.cumsum(change, dtype=np.int8)[:-1] == 0
    size = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))
    offsets = size[w.bounds].astype(np.int32)
    cut = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(w.data[keep])])
    return pc.if_else(pc.is_null(texts), None, cut)


ASKED = "bucket bigint, pack bigint, keys binary, ids binary"
ANSWERED = "pack bigint, step int, bucket bigint, bits binary"


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of every window of WINDOW words that also begins in a document with a smaller id.

    Words are runs of bytes other than ASCII white space. Windows are judged on the input, not on what is left. A
    removed word goes with the white space behind it; texts without repeats stay as they are. A null text has no
    words and stays null; rows that repeat an id don't count as earlier than each other; a null id is the largest.
    An empty table gives an empty result. Windows are told apart by a 64-bit hash.

    Returns all columns of ``docs``, and ``n_words`` and ``n_removed`` in place of any such columns.
    """
    others = [c for c in docs.columns if c not in (id, text, "n_words", "n_removed")]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    packs = size // PACK_BYTES + 1
    buckets = packs // PACKS_PER_BUCKET + 1
    pack = F.pmod(F.xxhash64(F.col(id)), F.lit(packs)).alias("pack")
    dealt = docs.select(pack, F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"), *(F.col(c).alias(f"c{k}") for k, c in enumerate(others)))
    dealt = dealt.repartition(packs, "pack")

    def phrases(table: pa.Table) -> pa.Table:
        _, keys, _ = (p := Pack(table, None, buckets)).phrases()
        return p.ask(keys, np.zeros(0, np.int64))

    def windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, keys, _, first = (p := Pack(table, answers, buckets)).windows()
        return p.ask(keys, first)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        p = Pack(table, answers, buckets)
        removed = p.removed()
        total = np.concatenate(([0], np.cumsum(removed)))[p.first]
        table = table.set_column(table.schema.get_field_index("text"), "text", cut_words(table.column("text"), removed))
        return table.drop_columns("pack").append_column("n_words", pa.array(np.diff(p.first))).append_column("n_removed", pa.array(np.diff(total)))

    def answered(asked: DataFrame, step: int) -> DataFrame:
        return asked.groupBy("bucket").applyInArrow(answers_of(step), ANSWERED)

    shared = answered(dealt.groupBy("pack").applyInArrow(phrases, ASKED), 0)
    earlier = answered(dealt.groupBy("pack").cogroup(shared.groupBy("pack")).applyInArrow(windows, ASKED), 1)
    schema = StructType([*dealt.schema.fields[1:], StructField("n_words", LongType()), StructField("n_removed", LongType())])
    result = dealt.groupBy("pack").cogroup(shared.union(earlier).groupBy("pack")).applyInArrow(cut, schema)
    names = {"id": id, "text": text, **{f"c{k}": c for k, c in enumerate(others)}}
    back = {c: k for k, c in names.items()}
    return result.select(*(F.col(back[c]).alias(c) for c in docs.columns if c in back), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without passages of earlier ones, and a digest of its remaining words."""
    kept = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
