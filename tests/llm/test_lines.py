import random

from larder.llm.lines import remove_lines, repeated_lines


def one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(docs) -> set[tuple[int, int]]:
    lines = [(i, no, line.strip(" ").split(" ")) for i, text in sorted(docs) for no, line in enumerate((text or "").split("\n")) if line.strip()]
    return {(i, no) for k, (i, no, w) in enumerate(lines) if any(w == v or min(len(w), len(v)) >= 5 and one_edit(w, v) for _, _, v in lines[:k])}


def test_equals_brute_force(spark):
    for seed, alphabet in enumerate(("ab", "abcdefghijkl")):
        r = random.Random(seed)
        lines = [r.choices(alphabet, k=r.randrange(1, 14)) for _ in range(60)]
        docs = []
        for i in range(40):
            text = []
            for line in r.choices(lines, k=4):
                line = list(line)
                for _ in range(r.randrange(3)):
                    k = r.randrange(len(line))
                    line[k : k + r.randrange(2)] = r.choices(alphabet, k=r.randrange(2))
                    line = line or ["a"]
                text.append(" ".join(line))
            docs.append((i, "\n".join(text)))
        found = repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
        assert {(r.doc_id, r.line_no) for r in found} == brute_force(docs)
        assert len(found) == len({(r.doc_id, r.line_no) for r in found})
        assert all((r.keep_id, r.keep_line_no) < (r.doc_id, r.line_no) for r in found)


def test_short_lines_repeat_only_when_equal(spark):
    docs = [(1, "Share this\nhome\n\t\n\none two three four"), (2, " Share this \nHome\n\t\n\none two three five"), (3, "home\nShare this page")]
    found = repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.line_no, r.keep_id, r.keep_line_no, r.edits) for r in found} == {(2, 0, 1, 0, 0), (3, 0, 1, 1, 0)}


def test_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(5000))
    docs = [(1, None), (2, ""), (3, long), (4, long + " x"), (5, "\n\n a b c d e \n"), (5, "\n\n a b c d e \n"), (6, "a b c d e\nheading\nnew words stand in this line"), (7, "a b c d x")]
    docs = spark.createDataFrame([(*d, "same") for d in docs], "doc_id bigint, text string, name string")
    found = repeated_lines(docs)
    assert {(r.doc_id, r.line_no, r.keep_id, r.edits) for r in found.collect()} == {(4, 0, 3, 1), (6, 0, 5, 0), (7, 0, 5, 1)}
    left = {r.doc_id: r.text for r in remove_lines(docs, found).collect()}
    assert left[6] == "heading\nnew words stand in this line" and 7 not in left and 4 not in left and left[1] is None
    assert repeated_lines(docs.limit(0)).count() == 0
