import pytest

from corpus_pipeline import numbered, one_of_similar, run, without_repeated_lines, without_repeated_passages


def words(name: str) -> str:
    return " ".join(f"{name}{k}" for k in range(60))


@pytest.mark.parametrize("stage", [one_of_similar, without_repeated_lines, without_repeated_passages])
def test_null_and_repeated_ids(spark, tmp_path, stage):
    rows = [(None, words("a")), (None, words("b")), (5, words("c")), (5, words("c")), (5, words("d")), (6, words("e")), (None, words("b"))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars int")
    numbered(docs).write.parquet(f"{tmp_path}/docs")
    left = stage(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted({(i or 0, t) for i, t in rows})


def test_whole_run_packs_every_kept_document(spark, sf0001):
    """Pieces of a document follow each other from its start, and fill each sequence without a gap."""
    pieces = run(spark, sf0001).select("doc_id", "piece", "start", "length", "sequence_id", "offset").collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    ends, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == ends.get(p.doc_id, 0)
        ends[p.doc_id] = p.start + p.length
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert len(documents) / 2 < len(ends) and set(ends) <= documents
    assert max(filled.values()) <= 2048
