"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.state import checkpointed, read_table

SEQUENCE_TOKENS = 2048
# How byte-level vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


# Stands for one token of its own wherever a text holds it; its id follows those of the ranked byte strings.
END_OF_TEXT = "<|endoftext|>"
WHITE = r"[^\S\x1c-\x1f]"
# A white-space run too long for the look-ahead in SPLIT_PATTERN, up to where that pattern ends its piece.
LONG_RUN = re.compile(rf"(?<!{WHITE})({WHITE}{{10000,}})(?={WHITE}|\Z|{re.escape(END_OF_TEXT)})")


@lru_cache(maxsize=2)
def byte_encoding(ranks_file: str, pattern: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def byte_encoder(ranks_file: str):
    """An encoder of text to token ids from a file of ranked byte strings."""
    encoding = byte_encoding(ranks_file, SPLIT_PATTERN)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts = LONG_RUN.split(text)
            if len(parts) == 1:
                raise
            runs = byte_encoding(ranks_file, r"\s+")
            return np.concatenate([(runs if k % 2 else encoding).encode_to_numpy(part, allowed_special="all") for k, part in enumerate(parts)])

    return encode


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first, which takes the rest."""
    rest = length % size or size
    return [(0, min(rest, length)), *((at, size) for at in range(rest, length, size))]


def best_filling(counts: np.ndarray, room: int, max_nodes: int) -> list[int]:
    """Lengths that fill ``room`` with the least waste, longest first, out of ``counts[length]`` items.

    Branch and bound over fillings: the best-fit choice (the longest item that fits, again and again) comes first
    and is the incumbent. A branch ends once even a full use of its remaining items leaves more waste. Fillings
    that another item would still fit into are dominated and never compared.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    below = np.concatenate(([0], np.cumsum(lengths * counts[lengths]))).tolist()  # tokens in items of shorter lengths
    lengths = lengths.tolist()
    best, best_waste, nodes, branches = (), room, 0, []

    def branch(room: int, open_lengths: int, chosen: tuple) -> None:
        """Go on with the longest open length that fits, as many items of it as possible first."""
        k = bisect_right(lengths, room, 0, open_lengths) - 1
        if k >= 0:
            branches.append((room, k, min(int(counts[lengths[k]]), room // lengths[k]), chosen))

    branch(room, len(lengths), ())
    while branches and best_waste and nodes < max_nodes:
        room, k, times, chosen = branches.pop()
        rest = room - times * lengths[k]
        if rest - below[k] >= best_waste:
            continue
        if times:
            nodes += 1
            branches.append((room, k, times - 1, chosen))
            chosen = (*chosen, (lengths[k], times))
        if rest < best_waste:
            best, best_waste = chosen, rest
        branch(rest, k, chosen)
    return [n for n, times in best for _ in range(times)]


def pack(lengths: np.ndarray, size: int, max_nodes: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, for items of 1 to ``size`` tokens.

    Bin completion: the longest open item gets the best filling of its remaining room. Items of one length are
    interchangeable, so a filling is used as often as the lengths allow. ``max_nodes`` bounds each search, after
    which its best filling so far is used; every item is packed in any case.
    """
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=size + 1)
    begin = np.cumsum(counts) - counts
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for longest in range(size, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            filling = [longest, *best_filling(counts, size - longest, max_nodes)]
            counts[longest] += 1
            times = min(int(counts[n]) // k for n, k in Counter(filling).items())
            at = 0
            for n in filling:
                items = order[begin[n] : begin[n] + times]
                bins[items], offsets[items] = np.arange(used, used + times), at
                begin[n] += times
                counts[n] -= times
                at += n
            used += times
    return bins, offsets


def tokenised_pieces(docs: DataFrame, ranks_file: str, size: int, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder(text.as_py() or ""), end_id).astype("<u4")
                rows += [(doc_id, k, at, n, zlib.crc32(ids[at : at + n].tobytes())) for k, (at, n) in enumerate(cut(len(ids), size))]
            if rows:
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(encode, PIECES)


def pack_documents(
    docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS, end_id: int = 0, pieces_per_task: int = 250_000
) -> DataFrame:
    """Place all documents in as few sequences of at most ``size`` tokens as the search finds.

    A document is its text's token ids and ``end_id``; a null text is empty. Only documents longer than a
    sequence are cut. Pieces are dealt evenly to tasks of about ``pieces_per_task``, whatever document they come
    from, and each task packs its own, so at most the last few sequences of a task have room to spare. Rows that
    repeat an id are packed as documents of their own. Other columns are not read; an empty table gives none.

    Returns per piece: doc_id, piece (from 0), start, length, ids_crc32, sequence_id and offset.
    """
    pieces = checkpointed(tokenised_pieces(docs.select(F.col(id).cast("bigint"), text), ranks_file, size, end_id))
    tasks = pieces.count() // pieces_per_task + 1

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = pack(table.column("length").to_numpy(), size)
        first = table.column("task")[0].as_py() << 40
        return table.drop_columns("task").append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(place, f"{PIECES}, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
