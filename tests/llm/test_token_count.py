import os

import sentencepiece

from kicau.llm.token_count import count_tokens
from tests.llm.rows import ODD, SCHEMA, documents, prose


def test_counts_match_the_library_and_texts_are_encoded_once(spark, scratch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, "<s> special </s>", *[prose(k % 3, 50) for k in range(30)]]
    docs, cache = documents(spark, texts), f"{scratch}/counts"
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = sorted((r.doc_id, len((r.text or "").encode()), n := len(processor.encode(r.text or "")), n > 100) for r in docs.collect())
    assert sorted(map(tuple, count_tokens(docs, model, cache, limit=100).collect())) == expected
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    more = documents(spark, [*texts, "one more", "one more"])
    assert count_tokens(more, model, cache).count() == len(texts) + 2
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) + 1


def test_no_rows_and_clashing_names(spark, scratch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert count_tokens(spark.createDataFrame([], SCHEMA), model, f"{scratch}/a").count() == 0
    docs = documents(spark, ["a", None], ids=[None, 1]).selectExpr("*", "1 as n_tokens", "2 as content", "3 as id")
    assert count_tokens(docs, model, f"{scratch}/a").columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert count_tokens(docs, model, f"{scratch}/a").count() == 2
