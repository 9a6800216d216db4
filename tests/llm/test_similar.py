import random

import pytest

from larder.llm import similar
from larder.llm.similar import group_similar


def shingles(text: str) -> set:
    w = text.split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}


def classes(docs: dict[int, str]) -> dict[int, int]:
    sets, out = {i: shingles(t) for i, t in docs.items()}, {i: i for i in docs}
    for _ in docs:
        new = {i: min(out[j] for j in docs if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in docs}
        if new == out:
            return out
        out = new
    return out


def links(docs: dict[int, str]) -> dict[int, int]:
    sets, text = {t: shingles(t) for t in docs.values()}, docs.items()
    return {i: sum(len(sets[t] & s) >= 0.8 * len(sets[t] | s) for u, s in sets.items() if u != t) for i, t in text}


@pytest.mark.parametrize("block_chars", [similar.BLOCK_CHARS, 20_000])
def test_equals_brute_force(spark, monkeypatch, block_chars):
    """Also where large neighbourhoods are compared block by block."""
    monkeypatch.setattr(similar, "BLOCK_CHARS", block_chars)
    r = random.Random(3)
    vocabulary = [f"w{k}" for k in range(500)]
    bases = [r.choices(vocabulary, k=n) for n in (3, 5, 12, 60, 60, 200, 400)]
    docs = {}
    for i in range(150):
        words = list(r.choice(bases))
        for _ in range(r.randrange(1 + len(words) // 25)):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        docs[i] = " ".join(words)
    found = group_similar(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(docs)
    assert {r.doc_id: r.n_links for r in found} == links(docs)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_crowded_bucket(spark):
    """Variants of one text, about as many of them below the threshold as above: no class and no link is lost."""
    r = random.Random(8)
    base, docs = [f"w{k}" for k in range(100)], {}
    for i in range(400):
        words = list(base)
        for k in r.sample(range(100), r.randrange(1, 5)):
            words[k] = f"x{r.randrange(10**6)}"
        docs[i] = " ".join(words)
    found = group_similar(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(docs)
    expected = links(docs)
    assert sum(r.n_links for r in found) >= 0.999 * sum(expected.values())
    assert all(r.n_links <= expected[r.doc_id] for r in found)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " "), (4, "a"), (5, " a\n"), (5, "a"), (None, "a"), (7, "b c"), (8, "x " * 30000), (9, "x " * 29999)]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, class_id int")
    found = group_similar(docs)
    assert {r.doc_id: r.class_id for r in found.collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, None: None, 7: 7, 8: 8, 9: 8}
    assert found.count() == docs.count()
    assert group_similar(docs.limit(0)).count() == 0
