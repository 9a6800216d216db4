import hashlib

from larder.llm.copies import group_copies

# Made up so that blocks repeat at different places, and some texts share all but their end.
TEXTS = ["abcd" * 9, "abcd" * 9, "abcd" * 8 + "abce", "abcd" * 5, None, "", "", "é" * 7, "abcdabcda", "abcdabcda", "bcdaabcda"]


def test_equals_grouping_by_text(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(0, TEXTS[0], "y"), (None, TEXTS[3], "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, name string")
    for bits in (64, 9):  # few bits make blocks share a hash at first
        found = group_copies(docs, block_bytes=4, hash_bits=bits).collect()
        assert len(found) == len(rows)
        groups = {}
        for i, text, _ in rows:
            groups.setdefault(text or "", []).append(i)
        for text, ids in groups.items():
            mine = [r for r in found if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
            assert len(mine) == len(ids) and {r.group_size for r in mine} == {len(ids)}
            assert {r.keep_id for r in mine} == {max(i for i in ids if i is not None)}
            assert [r.doc_id for r in mine if r.kept] == [mine[0].keep_id]
    assert group_copies(docs.limit(0)).count() == 0
