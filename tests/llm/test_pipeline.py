"""The corpus pipeline from end to end over odd made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_run_on_odd_documents(spark, odd_docs, tmp_path):
    docs = odd_docs.drop("Kept").withColumn("n_chars", F.length("text").cast("long"))
    copies = spark.createDataFrame([(1000 + i, " ".join(f"word{i}x{j * j % 97}" for j in range(90)), "en", f"s{i % 3}") for i in range(60)], "doc_id long, text string, lang string, source string")
    docs = docs.unionByName(copies.withColumn("n_chars", F.length("text").cast("long")))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_tokens", "token_ids", "round_trip"]
    rows = found.collect()
    assert rows and all(r.round_trip and len(r.token_ids) == 4 * r.n_tokens for r in rows)
    ids = {r.doc_id for r in rows}
    assert 40 not in ids and 21 not in ids and not {3, 9} <= ids


def test_an_empty_table_gives_no_documents(spark, no_docs, tmp_path):
    no_docs.drop("Kept").withColumn("n_chars", F.lit(0).cast("long")).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
