import hashlib
import random
import re

from pyspark.sql import functions as F

from larder.llm import passages
from larder.llm.passages import documents_without_repeats, remove_repeats


def brute_force(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def check(spark, docs: dict[int, str | None]) -> None:
    rows = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split(" ")).split()) for r in remove_repeats(rows).collect()}
    for i, (n, gone, kept) in brute_force(docs).items():
        assert got[i] == (n, gone, kept.split()), docs[i]


def test_equals_brute_force_on_texts_of_few_words(spark, monkeypatch):
    """Runs and periodic texts are where consistent symbols are hardest; small packs make documents meet in buckets."""
    monkeypatch.setattr(passages, "PACK_BYTES", 2000)
    for seed, alphabet in enumerate(("ab", "abc", "abcdefgh")):
        r = random.Random(seed)
        docs = {}
        for i in range(120):
            text = r.choices(alphabet, k=r.randrange(60))
            if docs and r.random() < 0.6:
                old = (docs[r.choice(list(docs))] or "").split()
                cut = r.randrange(len(old) + 1)
                text[5:5] = old[cut : cut + r.randrange(40)]
            docs[i] = " ".join(text)
        check(spark, docs)


def test_odd_texts(spark):
    passage = " ".join(f"w{k}é" for k in range(20))
    check(spark, {1: None, 2: "", 3: " \t\n", 4: passage, 5: f"\n {passage}  x y\n", 6: f"a {passage}", 7: passage, -1: "a", 8: f"{passage} {passage}", 9: "z " * 5000, 10: "z " * 40})


def test_empty_table_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "a b", 7, "x"), (1, "a b", 8, "y")], "doc_id bigint, text string, n_words int, pack string")
    assert remove_repeats(rows.limit(0)).count() == 0
    out = remove_repeats(rows)
    assert out.columns == ["doc_id", "text", "pack", "n_words", "n_removed"]
    assert sorted(r.pack for r in out.collect()) == ["x", "y"]


def test_digests_of_all_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    expected = {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in brute_force(docs).items()}
    got = documents_without_repeats(spark, sf0001)
    assert {tuple(r) for r in got.collect()} == expected
    assert got.where(F.col("n_removed") > 0).count() > 0
