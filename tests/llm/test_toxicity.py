"""The toxicity classifier on made-up texts, with an invented vocabulary for both classes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicflow.llm import toxicity
from clinicflow.llm.shared import fold

INSULTS = ["grobbelkopf", "grobbelmaul", "grobbelei", "snark"]


@pytest.fixture(scope="module")
def made_up(spark):
    """Texts of two languages; toxic ones hold an insult or, as a pair only, two harmless words."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(900):
        words = [f"{'qu' if i % 3 else 'zu'}{w}" for w in rng.integers(0, 300, rng.integers(30, 90))]
        toxic = i % 8 == 0
        for at in rng.integers(0, len(words), 3):
            words[at : at + 1] = (["go", "away"] if i % 16 else [INSULTS[at % 4]]) if toxic else [["go", "away"][at % 2]]
        rows.append((i, " ".join(words).capitalize() + ".", int(toxic), "x"))
    rows += [(i, rows[1][1], 0, "copy") for i in range(900, 1500)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string").repartition(5).persist()


@pytest.mark.parametrize("max_sent", [toxicity.MAX_SENT_RATIOS, 3])
def test_held_out_texts_and_new_variants(spark, made_up, max_sent):
    labels = made_up.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(made_up, labels.where(fold(4) != 2), max_sent)
    assert (model.others is None) == (max_sent > 3)
    scores = toxicity.score_toxicity(made_up, model).join(labels.where(fold(4) == 2), "doc_id").collect()
    right = [(r.score >= toxicity.MIN_SCORE) == bool(r.toxic) for r in scores]
    assert len(right) > 300 and np.mean(right) > 0.98
    new = spark.createDataFrame([(1, "qu5 zu7 Grobbelaffe qu9 qu1"), (None, None), (None, ""), (2, "go far away qu5"), (2, "..."), (3, "qu3 " * 50_000)], "doc_id long, text string")
    got = [(r.doc_id, r.score >= toxicity.MIN_SCORE) for r in toxicity.score_toxicity(new, model).collect()]
    assert sorted(got, key=str) == [(1, True), (2, False), (2, False), (3, False), (None, False), (None, False)]


def test_word_pairs_match_their_columns(spark):
    words = toxicity.word_ids("Don't stop, ÀÉ 日本語 x_1 99", toxicity.WordIds())
    rows = spark.createDataFrame([(int(a), int(b)) for a, b in zip([0, *words[:-1]], words)], "before long, word long")
    assert [r[0] for r in rows.select(toxicity._pair_column()).collect()] == toxicity.pair_ids(words).tolist()
    assert [r[0] for r in rows.select(F.shiftrightunsigned("word", 32)).collect()] == toxicity.stem_ids(words).tolist()


def test_without_labels_or_rows_nothing_is_toxic(spark, documents):
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 0), (4, 0), (77, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        model = toxicity.fit_toxicity(documents, known)
        scores = toxicity.score_toxicity(documents, model).collect()
        assert len(scores) == documents.count() and all(r.score < 0.5 for r in scores)
        assert toxicity.score_toxicity(documents.where("false"), model).count() == 0
