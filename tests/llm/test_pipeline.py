"""The corpus stages on rows whose ids are missing or repeated."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_toxic_rows_without_an_id_go(spark, scratch):
    # The texts are made up for the test.
    texts = ["bad awful one two" if i % 2 else "good kind one two" for i in range(80)]
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[1]), (1, texts[0])], "doc_id long, text string")
    left = corpus_pipeline.drop_toxic(spark, docs, scratch).collect()
    assert len(left) == 41 and {r.text for r in left} == {texts[0]}


def test_rows_are_judged_by_their_own_text(spark, scratch):
    passage = " ".join(f"exam{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("word", "other"))
    rows = [(None, passage), (3, passage), (3, text), (3, text), (4, text), (None, other), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted(map(str, ((r.doc_id, r.text) for r in clean.collect()))) == sorted(map(str, rows[2:]))
    kept = corpus_pipeline.keep_one_of_similar(spark, clean, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(
        map(str, [(3, text), (None, other), (5, None), (6, "")]))
