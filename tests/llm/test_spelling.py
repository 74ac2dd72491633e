"""Spelling variants against a comparison of all pairs of made-up words."""

import numpy as np
import pytest

from clinicflow.llm import spelling


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into another word ``b``."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)) :] == b[i + 1 :] for i in range(len(b)))


def by_all_pairs(words: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: sorted((-words[v], v) for v in words if one_apart(w, v)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * words[w] else None for w in words}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), form[w] and words[form[w]]) for w, n in words.items()}


@pytest.fixture(scope="module")
def made_up_words():
    """Random words over few letters, so that many are near each other, and odd ones: one letter, long runs, other scripts."""
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 9))): int(5 ** rng.integers(0, 6)) for _ in range(500)}
    return words | {"a" * 70: 3, "a" * 71: 40, "a" * 35 + "b" + "a" * 34: 1, "слово": 5, "слова": 50, "🙂": 1, "🙂🙂": 9, "x": 2}


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 40, 1])
def test_variants_equal_all_pairs(spark, made_up_words, block_words):
    rows = spark.createDataFrame([(w, n, "") for w, n in made_up_words.items()] + [(None, 5, ""), ("", 9, ""), ("empty", None, "")], "word string, n long, form string")
    got = spelling.spelling_variants(rows, block_words=block_words).collect()
    assert len(got) == len(made_up_words) and {tuple(r) for r in got} == by_all_pairs(made_up_words, spelling.MIN_RATIO)


def test_word_counts_of_whole_texts(spark, documents):
    rows = spark.createDataFrame([(None,), ("",), ("Überall überall ×÷abcde ABCDÉF abcdÉf",), ("abcdef, abcdef; abcdeĀf 日本abcdef " * 2,)], "text string")
    assert {tuple(r) for r in spelling.word_counts(rows).collect()} == {("Überall", 1), ("überall", 1), ("×÷abcde", 1), ("abcdÉf", 2), ("abcdef", 6)}
    assert spelling.document_spellings(documents.where("false")).count() == 0
    assert {r.word: r.n for r in spelling.document_spellings(documents).collect()}["passage"] == 120
