import random

import numpy as np
import pytest

from churnwise.llm.quality import fit, training_texts, with_quality_score


def made_up_texts(seed, count, junk):
    rng = random.Random(seed)
    words = ["river", "stone", "garden", "walk", "under", "bright", "evening", "they", "quiet", "found"]
    return [" ".join(rng.choice(words) + ("$$%" if junk else "") for _ in range(rng.randint(30, 80))) for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    return fit(made_up_texts(1, 60, False), made_up_texts(2, 60, True))


def test_held_out_texts_are_told_apart(model):
    assert np.mean(model.score(made_up_texts(3, 50, False)) >= 0.5) > 0.95
    assert np.mean(model.score(made_up_texts(4, 50, True)) < 0.5) > 0.95


def test_odd_rows(model, odd_documents, no_documents):
    rows = with_quality_score(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= r.quality_score <= 1 for r in rows)
    assert with_quality_score(no_documents, model).count() == 0


def test_the_training_sample_is_bounded(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(40)] + [(99, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(99, 1), (None, 1), (7, None)], "doc_id long, quality int")
    good, bad = training_texts(docs, labels, texts_per_class=5)
    assert len(good) <= 5 and len(bad) == 5


def test_empty_tables_score_one_half(spark, documents, no_documents, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit(*training_texts(no_documents, labels))
    assert {r.quality_score for r in with_quality_score(odd_documents, model).collect()} == {0.5}


def test_repeated_documents_count_once(spark, documents):
    docs = documents([(1, "b"), (1, "a"), (1, "a"), (2, "c")])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert training_texts(docs, labels) == (["a"], ["c"])
