"""Spelling variants against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfcast.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(words: dict[str, int], ratio: float) -> set[tuple]:
    near = {x: [y for y in words if one_edit(x, y)] for x in words}
    form = {}
    for x, others in near.items():
        best = min(others, key=lambda y: (-words[y], y), default=None)
        form[x] = best if best and words[best] >= ratio * words[x] else None
    found = set()
    for x, n in words.items():
        root = x
        while form[root]:
            root = form[root]
        found.add((x, form[x], root, n, len(near[x]), words[form[x]] if form[x] else None))
    return found


def test_variants_equal_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))): draw.choice([1, 5, 5, 25, 125, 700]) for _ in range(900)}
    words |= {"common" + "".join(draw.choices("xyz", k=4)): draw.randint(1, 3000) for _ in range(60)}  # halves that many have
    table = spark.createDataFrame([*[(x, n, "r") for x, n in words.items()], (None, 3, "r"), ("none", None, "r")], "word string, n long, root string")
    expected = brute_force(words, 5)
    for common in (5, 200, 10**9):
        monkeypatch.setattr(spelling, "COMMON_CHUNK", common)
        found = spelling.group_variants(table)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = found.collect()
        assert len(rows) == len(words) and {tuple(x) for x in rows} == expected
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_word_counts(spark, docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter(x.translate(lower) for text in texts for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {x.word: x.n for x in spelling.word_counts(docs).collect()} == expected
    assert {x.word for x in spelling.word_counts(docs, 6).collect()} == {x for x in expected if len(x) >= 6}
    assert spelling.word_counts(no_docs).count() == 0
