"""Accuracy of the learned scores on labels that they haven't seen."""

import itertools

import numpy as np
import pytest
from helpers import DATA_DIR
from pyspark.sql import functions as F

from ledgerscope.llm import credentials, jobs, line_quality, toxicity
from ledgerscope.llm.rows import collect_sample
from ledgerscope.tables import read_table


def test_held_out_quality(spark, sf001):
    rows = jobs.score_document_quality(spark, sf001)
    assert rows.count() == read_table(spark, sf001, "documents").count()
    known = rows.where("held_out").join(read_table(spark, sf001, "labels"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.97


def test_held_out_toxic_texts_are_found(spark):
    folder = f"{DATA_DIR}/sf0.1"
    rows = jobs.score_toxic_documents(spark, folder)
    known = rows.where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    flagged = {r["toxic"]: r["share"] for r in known.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert flagged[1] >= 0.9 and flagged[0] <= 0.03


def test_scores_are_weighted_shares_of_subwords():
    rng = np.random.default_rng(3)
    model = toxicity.ToxicityModel(rng.normal(0, 5, 1 << toxicity.BUCKET_BITS).astype(np.float32), -1.0)
    for text in ("", "a", "some plain words", "Some PLAIN words, words!", "déjà vu 中文", "word " * 3000):
        ids, shares = toxicity.bag(text)
        odds = model.base + sum(float(model.weights[i]) * float(s) for i, s in zip(ids, shares))
        assert model.score(text) == pytest.approx(1 / (1 + np.exp(-odds)), abs=1e-4)


def test_line_probabilities_match_enumeration():
    rng = np.random.default_rng(4)
    field = line_quality.LineField(np.zeros(line_quality.WIDTH), rng.normal(0, 1, (2, 2)))
    texts = [rng.normal(0, 2, n) for n in (3, 1, 6, 4)]
    good, pairs = field.marginals(texts)
    expected_pairs = np.zeros((2, 2))
    for odds, found in zip(texts, good):
        total, lines = 0.0, np.zeros(len(odds))
        counted = np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=len(odds)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(np.dot(odds, labels) + sum(field.steps[s] for s in steps))
            total += weight
            lines += weight * np.array(labels)
            for s in steps:
                counted[s] += weight
        assert np.allclose(found, lines / total)
        expected_pairs += counted / total
    assert np.allclose(pairs, expected_pairs)


def test_samples_stay_within_their_size(spark):
    rows = spark.createDataFrame([(str(i % 200), 1, b"x" * (10 if i % 7 else 5000)) for i in range(400)],
                                 "doc_id string, kind int, data binary")
    sample = collect_sample(rows, 1000)
    assert len(sample) == 100 and sample["doc_id"].is_unique and set(sample["data"].map(len)) == {10}
    assert sample.equals(collect_sample(rows.orderBy("doc_id"), 1000))
    assert len(collect_sample(rows, 1 << 20)) == 200 and not len(collect_sample(rows.where("false"), 1000))


def test_ids_keep_their_type(spark):
    # Made-up texts with ids that no floating-point number holds.
    for big, kind in ((2**60 + 1, "long"), ("a-1", "string")):
        docs = spark.createDataFrame([(big, "password = correcthorse"), (None, None)], f"doc_id {kind}, text string")
        model = toxicity.ToxicityModel(np.zeros(1 << toxicity.BUCKET_BITS, np.float32), 0.0)
        field = line_quality.LineField(np.zeros(line_quality.WIDTH), np.zeros((2, 2)))
        for rows in (toxicity.score_toxicity(docs, model), line_quality.score_line_quality(docs, field), credentials.secrets(docs)):
            assert {r["doc_id"] for r in rows.collect()} == {big, None}


def test_odd_texts_get_scores(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(0, 30)], "doc_id long, toxic int, quality int")
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (line_quality.fit_line_quality, line_quality.score_line_quality)):
        for known in (labels, labels.where("toxic = 1"), labels.where("false")):
            model = fit(odd_docs, known)
            assert score(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
            assert score(no_docs, model).count() == 0


def test_misspelled_insults_stay_close():
    # Invented words stand for harmful ones.
    calm, harsh = "the river runs past old mills and quiet farms", "you are a grumblewort"
    texts = [calm + f" number{i}" + (" grumblewort" if i % 2 else "") for i in range(60)]
    model = toxicity.train([toxicity.bag(t) for t in texts], np.array([i % 2 for i in range(60)]), 0.5)
    assert model.score(harsh) > 0.5 > model.score(calm) and model.score("you grumb1ewort") > model.score("you")
