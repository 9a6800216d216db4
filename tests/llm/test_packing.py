import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from larder.llm.packing import cut, pack, pack_documents


def fewest_bins(lengths, size: int) -> int:
    """A proven lower bound: items over half a bin never share one, and small ones only fill what those leave."""
    best = 0
    for k in range(size // 2 + 1):
        alone = (lengths > size - k).sum()
        large = lengths[(lengths > size // 2) & (lengths <= size - k)]
        small = lengths[(lengths <= size // 2) & (lengths >= k)].sum()
        best = max(best, alone + len(large) + max(0, -(-(small - (len(large) * size - large.sum())) // size)))
    return int(best)


def test_bins_are_gapless_and_few():
    r = np.random.default_rng(1)
    for n, low, high in ((3000, 1, 101), (500, 30, 60), (7, 1, 5), (0, 1, 2)):
        lengths = r.integers(low, high, n)
        bins, offsets = pack(lengths, 100)
        for b in np.unique(bins):
            mine = np.flatnonzero(bins == b)
            mine = mine[np.argsort(offsets[mine])]
            assert (offsets[mine] == np.cumsum(lengths[mine]) - lengths[mine]).all() and lengths[mine].sum() <= 100
        if n == 3000:
            assert fewest_bins(lengths, 100) <= len(np.unique(bins)) <= 1.002 * fewest_bins(lengths, 100)
    assert cut(5, 2) == [(0, 1), (1, 2), (3, 2)] and cut(4, 2) == [(0, 2), (2, 2)] and cut(1, 2) == [(0, 1)]


def test_thousands_of_empty_texts_fill_sequences(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 2 = 0, '', NULL) AS text")
    rows = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), size=2048).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3000
    assert sorted(Counter(r.sequence_id for r in rows).values()) == [952, 2048]


def test_pieces_are_the_library_s_tokens(spark, sf0001):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(40).collect()] + [None, "", "  é\n\n🙂 ", "word " * 5000]
    texts += ["<|endoftext|>", "a <|endoftext|> b\n<|endoftext|>", "x" + " " * 1_000_000, "\n" * 1_000_000 + "x y", "a" + " " * 1_000_000 + "b \x1c" + "\t" * 1_000_000 + "<|endoftext|> c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert sum(r.length for r in mine) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine)
    assert pack_documents(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
