"""The stages of the corpus pipeline on made-up documents whose ids are null, repeated or shared."""

from collections import Counter

import corpus_pipeline

BODY = " ".join(f"term{i * i % 997}" for i in range(400))
OTHER = " ".join(f"other{i * i % 991}" for i in range(400))
THIRD = " ".join(f"third{i * i % 983}" for i in range(400))


def kept(stage, spark, rows, root=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in out.collect())


def test_one_of_equal_texts_stays_whatever_the_ids(spark):
    rows = [(None, BODY, "en"), (None, BODY, "en"), (7, OTHER, "en"), (7, OTHER, "en"), (3, THIRD + " ", "en"), (2, THIRD, "en"), (2, "clean", "en"), (5, "same", "en"), (4, "same", "en")]
    assert kept(corpus_pipeline.one_of_equal_texts, spark, rows) == Counter([(None, BODY), (7, OTHER), (3, THIRD + " "), (2, "clean"), (4, "same")])


def test_one_of_near_duplicates_stays_whatever_the_ids(spark):
    rows = [(None, BODY, "en"), (None, BODY.upper(), "en"), (7, OTHER, "en"), (7, OTHER, "en"), (1, THIRD, "en"), (2, THIRD.upper(), "en"), (2, "a clean text", "en")]
    got = kept(corpus_pipeline.one_of_near_duplicates, spark, rows)
    assert Counter((i, t.lower()) for i, t in got.elements()) == Counter([(None, BODY), (7, OTHER), (1, THIRD), (2, "a clean text")])
    assert (1, THIRD) in got


def test_only_texts_with_a_benchmark_passage_go(spark, tmp_path):
    spark.createDataFrame([(1, BODY[:300])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, BODY, "en"), (None, OTHER, "en"), (7, BODY, "en"), (7, THIRD, "en")]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, str(tmp_path)) == Counter([(None, OTHER), (7, THIRD)])


def test_a_missing_language_is_predicted(spark):
    english = ["the cat and the dog sat on the mat", "where is the other one then", "that thing was over there with them"]
    german = ["der hund und die katze schlafen nicht", "wo ist denn das andere geblieben", "ich habe nichts davon gewusst"]
    rows = [(i, t, lang) for lang, texts in (("en", english), ("de", german)) for i, t in enumerate(texts * 5)]
    rows += [(90, "they think that the weather is better", None), (91, "nicht nur das wetter ist schlecht", None), (92, "... 12", "en"), (93, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").where("doc_id >= 90").collect()}
    assert kept == {90: "en", 91: "de"}


def test_rows_from_files_keep_their_numbers_and_columns(spark, tmp_path):
    """Also beside a column that is called like the row numbers."""
    rows = [(i // 2, t, "x") for i, t in enumerate([BODY, BODY, OTHER, THIRD, THIRD, OTHER + " "])]
    spark.createDataFrame(rows, f"doc_id long, text string, {corpus_pipeline.ROW} string").repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    keyed = corpus_pipeline.with_row_keys(docs)
    assert keyed.select(keyed.columns[-1]).distinct().count() == 6
    out = corpus_pipeline.one_of_equal_texts(spark, docs, "")
    assert out.columns == docs.columns and sorted(tuple(r) for r in out.collect()) == sorted([rows[0], rows[3], rows[5]])
