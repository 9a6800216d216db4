import random
import re
from collections import Counter

from larder.llm.phrases import collocations, count_names, propose, write_phrases


def brute_force(docs, min_count, max_words, top):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    rows = {}
    for (lang, *words), a in often.items():
        inside = [b for (other, *longer), b in often.items() if other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))]
        if inside and max(inside) >= a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for lang, found in rows.items() for k, (s, a, p, left, right) in enumerate(sorted(found)[:top])}


def made_up_texts(seed: int):
    r = random.Random(seed)
    fixed = ["New York City", "out of the blue", "élan\tvital", "a a a a a a a"]
    docs = []
    for _ in range(120):
        words = [r.choice(fixed) if r.random() < 0.2 else r.choice("abcdefgh") + r.choice(["", "", ".", ",", "\n", "  ", "\v"]) for _ in range(r.randrange(40))]
        docs.append((r.choice(["en", "fr", None]), " ".join(words)))
    return docs


def test_equals_brute_force_with_and_without_help_from_the_sample(spark):
    for seed, sample in ((1, 0.5), (2, 0.0)):
        docs = made_up_texts(seed)
        found = collocations(spark.createDataFrame(docs, "lang string, text string").repartition(3), min_count=8, top=15, sample=sample).collect()
        assert {tuple(r) for r in found} == brute_force(docs, 8, 5, 15)
        assert len(found) == len({(r.lang, r.rank) for r in found})


def test_odd_rows(spark):
    docs = [(None, None), ("en", ""), ("en", " \t\n."), ("und", "x y " * 5000), (None, "X  Y"), (None, "X  Y")]
    table = spark.createDataFrame([(*d, "same", 1) for d in docs], "lang string, text string, phrase string, n int")
    found = {r.phrase: (r.a, r.l, r.r, r.n) for r in collocations(table).collect()}
    assert found["x y x y x"][0] == 4998
    assert found["x y"] == (5002, 5002, 5002, 10004)
    assert collocations(table.limit(0)).count() == 0


def test_products_beyond_64_bits_stay_exact(spark):
    docs = [("en", "p q " * 60000)] * 3
    found = {r.phrase: r for r in collocations(spark.createDataFrame(docs, "lang string, text string")).collect()}
    assert found["p q"].score == 1000 * 180000 * 360000 // (180000 * 180000)


def test_each_phrase_is_written_once_however_many_tasks_meet_it(spark):
    rows = [("en", f"salt and pepper, bread and butter. {k}") for k in range(400)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(16)
    sizes = range(1, 4)
    found = count_names(docs, sizes, propose(docs, 50, 3, 1.0)).where("n >= 50 and check != 0").cache()
    written = write_phrases(docs, sizes, found).where("words > 0")
    assert found.count() == 11
    assert sorted(r.phrase for r in written.collect()) == sorted(
        ["salt", "and", "pepper", "bread", "butter", "salt and", "and pepper", "bread and", "and butter", "salt and pepper", "bread and butter"]
    )
