"""All stages of the corpus pipeline over made-up documents."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_clean_text_once_and_leave_no_scratch_tables(spark, tmp_path):
    rng = random.Random(12)
    words = [f"word{k}" for k in range(3000)]

    def lines(n):
        return [" ".join(rng.choices(words, k=12)) for _ in range(n)]

    clean = [lines(10) for _ in range(60)]
    item = " ".join(rng.choices(words, k=30))
    shared = clean[3][:4]
    texts = ["\n".join(t) for t in clean]
    texts += ["\n".join(shared + (own := lines(10))), "\n".join(clean[5][:9] + ["one other last line here"])]  # 60, 61
    texts += ["\n".join([*lines(9), item]), "too short", None, "a b c " * 100]  # 62 to 65
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {k: texts[k] for k in range(60)} | {60: "\n".join(own), 61: "one other last line here"}
    assert set(found) <= set(expected) and len(found) >= 0.9 * len(expected)
    for k, row in found.items():
        assert row["token_ids"] == library.encode(expected[k], add_special_tokens=False).ids, k
    assert corpus_pipeline._left == []


def test_the_pipeline_runs_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
