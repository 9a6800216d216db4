"""Words of many texts at once, as numpy arrays over Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
IN_WORD = np.ones(256, bool)
IN_WORD[list(SPACES)] = False
# A fixed random value for each byte; spaces count nothing.
BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * IN_WORD
STEP = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of a list of texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray  # bytes of all texts, one after the other
    bounds: np.ndarray  # byte offset of each text, and the end
    first: np.ndarray
    start: np.ndarray  # byte offsets of each word in data
    stop: np.ndarray
    name: np.ndarray  # 64-bit hash of each word

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and each text's offset (and the end); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    """Words are the runs of bytes other than ASCII white space."""
    data, bounds = text_bytes(texts)
    inside = np.append(IN_WORD[data], False)
    before = np.concatenate(([False], inside[:-1]))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside & (edge | ~before))
    stop = np.flatnonzero(before & (edge | ~inside))
    if not len(start):
        return Words(data, bounds, np.zeros(len(bounds), np.int64), start, stop, np.zeros(0, np.uint64))
    lengths = np.diff(np.append(start, len(data)))
    place = np.arange(start[0], len(data)) - np.repeat(start, lengths)
    value = BYTE_VALUE[data[start[0] :]] * powers(STEP, int(lengths.max()))[place]
    name = mix(np.add.reduceat(value, start - start[0]))
    return Words(data, bounds, np.searchsorted(start, bounds), start, stop, name)


def window_names(name: np.ndarray, width: int, base: np.uint64 = np.uint64(0xD1342543DE82EF95)) -> np.ndarray:
    """Hash of each ``width`` consecutive words, by the first one's index; windows may span two texts."""
    if len(name) < width:
        return np.zeros(0, np.uint64)
    weight, n = powers(base, width), len(name) - width + 1
    total = name[:n] * weight[0]
    for k in range(1, width):
        total += name[k : k + n] * weight[k]
    return mix(total)


def chunks(batch, texts: str, size: int = CHUNK_BYTES) -> Iterator:
    """Slices of an Arrow table or batch that hold about ``size`` bytes of text, whole rows each."""
    _, bounds = text_bytes(batch.column(texts))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
