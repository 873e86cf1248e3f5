"""Toxic passages: the scan against brute force, and accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import toxicity


def brute_force(scores: list[float]) -> list[tuple[int, int]]:
    """The best run of a list (shortest of equals), then those on its left and right."""
    runs = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best = max(runs, default=(0,))
    if best[0] <= 0:
        return []
    i, j = best[2:]
    return brute_force(scores[:i]) + [(i, j)] + [(a + j, b + j) for a, b in brute_force(scores[j:])]


def test_passages_equal_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        scores = [draw.randint(-9, 6) + draw.random() for _ in range(draw.randint(0, 14))]
        found = toxicity.passages(np.array(scores))
        assert [x[1:] for x in found] == brute_force(scores)
        assert all(abs(x - sum(scores[i:j])) < 1e-9 for x, i, j in found)


def test_held_out_documents(spark):
    """Made-up texts in which toxic documents have several words of one family, some never seen before."""
    draw = random.Random(3)
    syllables = ["ka", "lo", "mi", "ter", "an", "su", "pel", "or", "ben", "di"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    rows = []
    for i in range(900):
        toxic = int(i % 9 == 0)
        words = [word() for _ in range(draw.randint(40, 200))]
        for _ in range(6 * toxic):
            words.insert(draw.randrange(len(words)), "grulsh" + word())
        rows.append((i, " ".join(words), toxic, "x"))
    rows += [(900, None, None, "x"), (901, "", 0, "x"), (902, "lo " * 5000, 0, "x"), (902, "lo " * 5000, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = docs.select("doc_id", "toxic").where("doc_id % 3 != 0 or doc_id % 4 = 1").union(spark.createDataFrame([(None, 1), (5000, 1)], "doc_id long, toxic int"))
    model = toxicity.fit(docs, labels)
    found = toxicity.toxicity(docs, model).join(labels.where("doc_id is not null").select("doc_id").distinct(), "doc_id", "left_anti")
    held_out = found.join(docs.select("doc_id", "toxic"), "doc_id").where("toxic is not null").collect()
    assert len(held_out) > 150
    right = [(x.score >= 0.5) == bool(x.toxic) for x in held_out]
    assert np.mean(right) > 0.97 and np.mean([y for x, y in zip(held_out, right) if x.toxic]) > 0.9
    every = toxicity.toxicity(docs, model)
    assert every.count() == len(rows) and every.where(~F.col("score").between(0, 1)).count() == 0
    assert {x.score for x in every.where("doc_id in (900, 901)").collect()} == {1 / (1 + np.exp(-model.intercept))}
    assert every.where("score > 0.5 and size(passages) = 0").count() == 0


def test_without_documents_or_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity(no_docs, toxicity.fit(no_docs, labels)).count() == 0
    assert toxicity.toxicity(docs, toxicity.fit(docs, labels)).where("score > 0.5").count() == 0
