"""The corpus pipeline on the small tables and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from openrank.llm.queries import table
from tests.llm.conftest import sentence


def test_stages_keep_the_columns_and_the_clean_documents(spark, small_folder, odd_docs, no_docs):
    docs = table(spark, small_folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, no_docs, small_folder).count() == 0, name
        kept = stage(spark, odd_docs, small_folder)
        assert kept.columns == odd_docs.columns and {3, 4, 6, 7} <= {r.doc_id for r in kept.select("doc_id").collect()}, name
    packed = corpus_pipeline.run(spark, small_folder)
    assert 0.7 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()


def test_only_near_copies_go_when_ids_repeat_or_are_missing(spark, draw):
    texts = [sentence(draw, 80) for _ in range(5)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[1] + " end"), (None, texts[3]), (None, texts[3]), (None, texts[0]), (3, texts[4])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([*rows[:3], rows[4], rows[7]], key=repr)


def test_columns_named_like_added_ones_are_kept(spark, small_folder, odd_docs):
    """The extra columns are made up for the test."""
    names = ["_lower", "_letters", "score", "lang_pred", "bits_per_byte", "removed_words", "row"]
    docs = odd_docs.drop("score").select("*", *(F.lit(k).alias(c) for k, c in enumerate(names)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_folder)
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.select(*names).collect()} == {tuple(range(len(names)))}, name


def test_only_texts_in_no_known_language_go(spark, small_folder, tmp_path):
    """The third text is Russian, which no document of the folder is in."""
    rows = [(1, "The council met on Tuesday and agreed on a new plan."), (2, "12 + 7 = 19"), (3, "Совет собрался во вторник и принял новый план.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, small_folder).collect()] == [1]
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, str(tmp_path)).orderBy("doc_id").collect()] == [1, 3]
