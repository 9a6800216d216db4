import os

import sentencepiece

from larder.llm.pieces import decode_ids, encode_texts


def test_equals_the_library(spark, sf0001):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += ["", None, " ", "  two  spaces ", "日本語 🙂\ttabs\n\n", "a" * 3000, "▁ x▁▁y", "x=1000000;" * 50, "=== --- ...", "é́ñ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = encode_texts(docs, model)
    for r in decode_ids(encoded, model).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text)
        assert r.text == text.replace("▁", " ")
    assert encode_texts(docs.limit(0), model).count() == 0
