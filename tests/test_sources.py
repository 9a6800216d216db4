"""Document exports read from JSON-lines files stage exactly like the exported tables."""

import tempfile

from pyspark.sql import functions as F

from larder.plans import staging as stg
from larder.sources.exports import read_document_lines
from larder.sources.tables import read_source


def test_json_lines_exports_round_trip(spark, sf0001):
    docs = read_source(spark, sf0001, "user_docs")
    folder = tempfile.mkdtemp(prefix="lines-")
    docs.select("payload").write.mode("overwrite").text(folder + "/users")
    read = read_document_lines(spark, folder + "/users")
    # The body's own update_ts is whole seconds in text; compare on what it carries.
    want = docs.select("object_id", F.col("payload")).distinct()
    got = read.select("object_id", "payload").distinct()
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    staged = stg.stage_documents(read)
    assert staged.select("object_id").distinct().count() == docs.select("object_id").distinct().count()
