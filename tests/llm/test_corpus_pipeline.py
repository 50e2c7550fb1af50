"""The stages hand documents on unchanged and end in packed tokens."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_whole_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tables).cache()
        assert after.columns == docs.columns, name
        assert 0.5 * before.count() < after.count() <= before.count(), name
        assert after.exceptAll(before).count() == 0, name
        before = after
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_one_of_two_barely_similar_texts_is_dropped(spark, data_dir):
    # Both texts of a pair have 200 runs of five words, 178 of them in common: a similarity of 0.802.
    words = F.transform(F.sequence(F.lit(0), F.lit(225)), lambda at: F.concat_ws("_", (F.col("id") / 2).cast("long"), at))
    text = F.array_join(F.slice(words, F.when(F.col("id") % 2 == 0, 1).otherwise(23), 204), " ")
    docs = spark.range(6_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    kept = corpus_pipeline.drop_copies(spark, docs, f"{data_dir}/sf0.001")
    assert kept.count() == kept.where("doc_id % 2 = 0").count() == 3_000
