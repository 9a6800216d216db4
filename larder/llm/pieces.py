"""Encoding of text with a SentencePiece model of merged pieces, as the shortest path through a weighted transducer.

The model is compiled into tables. Its transducer first normalises (a space becomes a mark, and one stands in front),
then reads pieces; its state is the last piece. A step from one piece to the next weighs nothing if the model, merging
the best pair first, keeps the two apart, and is closed (infinitely heavy) if it would join letters across their border.
Letters without a piece pass as bytes. So exactly one path of finite weight leads to each place in a word, and the
shortest path is the model's own encoding. All distinct words of a batch take their steps at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from larder.llm.state import read_table
from larder.llm.words import STEP, chunks, mix, powers

SPACE = "▁"
NEVER = np.int64(2**40)
NORMAL, BYTE = 1, 6
CHUNK_BYTES = 1 << 20
NO_IDS = np.zeros(0, np.int64)
REMEMBERED_WORDS = 250_000


class Lookup:
    """A fixed map from 64-bit keys to numbers, for many keys at once; -1 where there is none."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        # Where the keys with each value of their leading bits begin; few keys share one.
        bits = len(keys).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.begin = np.searchsorted((self.keys >> self.shift).astype(np.int64), np.arange(1 << bits)).astype(np.int32)
        self.keys = np.append(self.keys, np.uint64(2**64 - 1))
        self.values = np.append(self.values, -1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.begin[(keys >> self.shift).astype(np.int64)]
        there = self.keys[at]
        behind = np.flatnonzero(there < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return np.where(self.keys[at] == keys, self.values[at], -1)


def letter_keys(letters: np.ndarray) -> np.ndarray:
    """Running sums of which differences name the letters between two places."""
    return np.concatenate(([np.uint64(0)], np.cumsum(mix(letters.astype(np.uint64) + np.uint64(1)) * powers(STEP, len(letters)), dtype=np.uint64)))


INVERSE = np.uint64(pow(int(STEP), -1, 2**64))


NOTHING = np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3


class Transducer:
    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as schema

        with open(model_file, "rb") as file:
            model = schema.ModelProto.FromString(file.read())
        normal = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces:
            raise ValueError("only models of merged pieces that leave characters as they are can be compiled")
        self.front = SPACE if normal.add_dummy_prefix else ""
        self.memory = NOTHING
        self.pieces = [p.piece for p in model.pieces]
        ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == NORMAL}
        self.byte_ids = np.array([k for _, k in sorted((int(p.piece[1:-1], 16), k) for k, p in enumerate(model.pieces) if p.type == BYTE)])
        self.written = np.array([p.piece.replace(SPACE, " ").encode() for p in model.pieces], object)
        self.written[self.byte_ids] = [bytes([k]) for k in range(256)]
        self.rank = np.full(len(self.pieces), -1, np.int64)
        by_score = sorted(ids.values(), key=lambda k: -model.pieces[k].score)
        self.rank[by_score] = np.arange(len(by_score))
        self.rank[[k for p, k in ids.items() if len(p) == 1]] = -1  # letters are there from the start
        self.left, self.right = np.full((2, len(self.pieces)), -1, np.int64)
        joined: dict[tuple[int, int], int] = {}
        for piece, k in ids.items():
            for cut in range(1, len(piece)):
                a, b = ids.get(piece[:cut]), ids.get(piece[cut:])
                if a is not None and b is not None:
                    joined[a, b] = k
        self.longest = max(map(len, ids))
        for piece, k in ids.items():
            if len(piece) > 1:
                self.left[k], self.right[k] = self.last_merge(piece, ids)
        whole = {p: k for p, k in ids.items() if len(p) == 1 or self.left[k] >= 0}
        self.find = Lookup(np.array([self.name(p) for p in whole], np.uint64), np.array(list(whole.values())))
        pairs = np.array(list(joined), np.uint64)
        self.join = Lookup(mix(pairs[:, 0] << np.uint64(32) | pairs[:, 1]), np.array(list(joined.values())))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(self.written[ids].tolist()).decode("utf-8", "replace")
        return text[len(self.front) :]

    @staticmethod
    def name(piece: str) -> int:
        return int(mix(letter_keys(np.array([ord(c) for c in piece]))[-1:])[0])

    def last_merge(self, piece: str, ids: dict[str, int]) -> tuple[int, int]:
        """The two pieces that the model joins last when it reads ``piece``; (-1, -1) if it doesn't end as one."""
        parts = list(piece)
        while len(parts) > 1:
            found = [(self.rank[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
            if not found:
                return -1, -1
            i = min(found)[1]
            if len(parts) == 2:
                return ids.get(parts[0], -1), ids.get(parts[1], -1)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return -1, -1

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the model keeps piece ``a`` and a following ``b`` apart; -1 is a letter without a piece.

        Undoes the merges that formed both pieces, latest first. The two are joined if, at some time, the parts at
        their border form a piece that is better than the next merge of either part. Equal merges go from the left.
        """
        out = np.ones(len(a), bool)
        rows = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[rows], b[rows]
        end_a, end_b = np.full((2, len(rows)), NEVER)
        while len(rows):
            piece = self.join(mix(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)))
            rank = np.where(piece >= 0, self.rank[piece], NEVER)
            crossed = (rank < end_a) & (rank <= end_b) & (rank < NEVER)
            out[rows[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            end_a, end_b = np.where(undo_a, rank_a, end_a), np.where(undo_a, end_b, rank_b)
            more = ~crossed & ((rank_a >= 0) | (rank_b >= 0))
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            rows, a, b, end_a, end_b = rows[more], a[more], b[more], end_a[more], end_b[more]
        return out

    def paths(self, letters: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place in the words: the piece that ends there on the only open path, and its length."""
        keys, back = letter_keys(letters), np.cumprod(np.append(np.uint64(1), np.full(len(letters), INVERSE)), dtype=np.uint64)
        piece, length = np.full(len(letters) + 1, -1), np.zeros(len(letters) + 1, np.int64)
        order = np.argsort(start - stop, kind="stable")
        start, size = start[order], (stop - start)[order]
        for n in range(1, int(size.max(initial=0)) + 1):
            begin = start[: np.searchsorted(-size, -n, side="right")]
            end = begin + n
            open_ = np.arange(len(begin))
            for k in range(min(n, self.longest), 0, -1):
                if not len(open_):
                    break
                at = end[open_] - k
                found = self.find(mix((keys[at + k] - keys[at]) * back[at]))
                there = np.flatnonzero((found >= 0) & ((k == n) | (length[at] > 0)))
                if k < n:
                    there = there[self.apart(piece[at[there]], found[there])]
                hit = open_[there]
                piece[end[hit]], length[end[hit]] = found[there], k
                stay = np.ones(len(open_), bool)
                stay[there] = False
                open_ = open_[stay]
            plain = end[open_]
            plain = plain[(self.find(mix((keys[plain] - keys[plain - 1]) * back[plain - 1])) < 0)]
            length[plain] = 1  # a letter without a piece
        return piece, length

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's begin (and the end)."""
        written = [(self.front + t.replace(" ", SPACE)) if t else "" for t in texts]
        letters = np.frombuffer("".join(written).encode("utf-32-le"), np.uint32)
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in written]))).astype(np.int64)
        if not len(letters):
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        space = letters == ord(SPACE)
        first = space & ~np.append(False, space[:-1])
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(first)
        stop = np.append(start[1:], len(letters))
        keys = letter_keys(letters)
        names = mix((keys[stop] - keys[start]) * np.cumprod(np.append(np.uint64(1), np.full(len(letters), INVERSE)), dtype=np.uint64)[start])
        _, index, which = np.unique(names, return_index=True, return_inverse=True)
        ids, begin, counts = self.words(names[index], letters, start[index], stop[index])
        sizes = counts[which]
        total = np.concatenate(([0], np.cumsum(sizes)))
        place = np.arange(total[-1]) - np.repeat(total[:-1] - begin[which], sizes)
        return ids[place], total[np.searchsorted(start, bounds)]

    def words(self, names: np.ndarray, letters: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words, and where each given word's begin and their number; known words aren't encoded again."""
        known, ids, begin, counts = self.memory
        new = ~np.isin(names, known, assume_unique=True)
        if len(known) > REMEMBERED_WORDS:
            known, ids, begin, counts = NOTHING
            new[:] = True
        more, sizes = self.collect(letters, start[new], stop[new], *self.paths(letters, start[new], stop[new]))
        known = np.concatenate((known, names[new]))
        order = np.argsort(known, kind="stable")
        begin = np.concatenate((begin, len(ids) + np.cumsum(sizes) - sizes))[order]
        counts, ids = np.concatenate((counts, sizes))[order], np.concatenate((ids, more))
        self.memory = known[order], ids, begin, counts
        at = np.searchsorted(known[order], names)
        return ids, begin[at], counts[at]

    def collect(self, letters: np.ndarray, start: np.ndarray, stop: np.ndarray, piece: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids along each word's path, in order, and their number for each word."""
        if not len(start):
            return NO_IDS, NO_IDS
        at, word, found = stop.copy(), np.arange(len(start)), []
        while len(word):
            found.append((word, at, piece[at]))
            at = at - length[at]
            more = at > start[word]
            word, at = word[more], at[more]
        word, at, ids = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, word))
        word, at, ids = word[order], at[order], ids[order]
        plain = np.flatnonzero(ids < 0)
        coded = [chr(c).encode() for c in letters[at[plain] - 1]]
        times = np.ones(len(ids), np.int64)
        times[plain] = [len(c) for c in coded]
        out = np.repeat(ids, times)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return out, np.bincount(np.repeat(word, times), minlength=len(start))


@lru_cache(maxsize=1)
def compiled(model_file: str) -> Transducer:
    return Transducer(model_file)


def encode_texts(docs: DataFrame, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each whole text, as the model's own encoder gives them.

    A null or empty text has no ids. Rows stay as they are, repeated ones too; an empty table gives an empty result;
    columns other than the id and the text are not read. Returns the id and ``ids``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model_file)
        for batch in batches:
            for part in chunks(batch, text, CHUNK_BYTES):
                ids, bounds = transducer.encode([t or "" for t in part.column(text).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(id), lists], [id, "ids"])

    schema = StructType([docs.schema[id], StructField("ids", ArrayType(IntegerType()))])
    return docs.select(id, text).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_file: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text of each row's ids: pieces written out, bytes joined to letters, marks as spaces, the first one dropped.

    Null counts as no ids. Other columns are not read. Returns the id, the ids and ``text``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model_file)
        for batch in batches:
            texts = pa.array([transducer.decode(row.values.to_numpy() if row.is_valid else NO_IDS) for row in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], [id, ids, "text"])

    schema = StructType([encoded.schema[id], encoded.schema[ids], StructField("text", StringType())])
    return encoded.select(id, ids).mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The token ids of every document, and a digest of the text that they decode to."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), model), model)
    return decoded.select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))
