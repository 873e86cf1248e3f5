"""Ranked search against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter

from shelfcast.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    """Every document scored for every query."""
    terms = [Counter(TERM.findall((text or "").translate(LOWER))) for _, text in docs]
    size = [sum(x.values()) for x in terms]
    many, total = sum(x > 0 for x in size), sum(size)
    spread = Counter(t for x in terms for t in x)
    found = set()
    for name, text in queries:
        scores = []
        for (doc, _), counts, n in zip(docs, terms, size):
            score = 0
            for t in set(TERM.findall((text or "").translate(LOWER))) & counts.keys():
                weight = math.floor(1000 * math.log((2 * many + 2) / (2 * spread[t] + 1)))
                length = 100 - 50 + 50 * n * many // total
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * length))
            if score > 0:
                scores.append((-score, doc))
        found |= {(name, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_ranks_equal_brute_force(spark, docs, no_docs, texts, monkeypatch):
    rows = list(enumerate(texts))
    asked = [(1, texts[3][:150]), (2, texts[0]), (3, "SPAM ham, unheard-of"), (4, None), (5, ""), (6, texts[-1][:4000]), (1, texts[3][:150]), (None, "é x")]
    queries = spark.createDataFrame([(*x, "en", 1) for x in asked], "item_id long, text string, doc_id string, rank int")
    expected = brute_force(rows, asked, top=7)
    found = ranking.rank_documents(docs, queries, top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(x) for x in found.collect()} == expected
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", 1500)  # several shards, and several blocks of queries
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 300)
    assert {tuple(x) for x in ranking.rank_documents(docs, queries, top=7).collect()} == expected
    assert ranking.rank_documents(no_docs, queries).count() == 0
    assert ranking.rank_documents(docs, queries.limit(0)).count() == 0


def test_copies_that_tie_are_ranked_by_id(spark):
    docs = spark.createDataFrame([(i, "same words here" if i % 2 else "others") for i in range(200, 0, -1)], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "words")], "item_id string, text string")
    found = ranking.rank_documents(docs, queries, top=5).orderBy("rank").collect()
    assert [x.doc_id for x in found] == [1, 3, 5, 7, 9] and len({x.score for x in found}) == 1
