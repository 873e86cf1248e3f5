"""Near-duplicate documents, lines, passages and vectors, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import embeddings, fuzzy_lines, links, repeats, simhash

from .conftest import make_docs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def roots(n: int, pairs) -> list[int]:
    """The smallest index that each of ``n`` items reaches."""
    root = list(range(n))
    pairs = list(pairs)
    while True:
        before = root.copy()
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_components_of_long_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (-5, 200), (200, 139)]
    random.Random(2).shuffle(pairs)
    found = {x.node: x.root for x in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = {i: 0 for i in range(1, 61)} | {i: -5 for i in [*range(100, 140), 200]}
    assert found == expected


def test_fingerprints_and_groups(spark, docs, no_docs, texts):
    found = {x.doc_id: x for x in simhash.near_duplicates(docs).collect()}
    prints = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{x:016x}" for x in prints]
    near = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert [found[i].component_id for i in range(len(texts))] == roots(len(texts), near)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == set(roots(len(texts), near))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_fingerprints_in_split_cells(spark, monkeypatch):
    """Many near fingerprints in the same cells, which are compared in several blocks."""
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(5)]
    bits = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for c in centres for _ in range(60)})
    table = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in bits], "bits long")
    monkeypatch.setattr(links.in_blocks, "__defaults__", (16,))
    found = {x.node % (1 << 64): x.root % (1 << 64) for x in links.components(simhash.near_links(table, 4, 6)).collect()}
    near = [(a, b) for a, b in combinations(range(len(bits)), 2) if (bits[a] ^ bits[b]).bit_count() <= 4]
    expected = roots(len(bits), near)
    groups, mine = {}, {}
    for i, x in enumerate(bits):
        groups.setdefault(expected[i], set()).add(x)
        mine.setdefault(found.get(x, x), set()).add(x)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, mine.values()))


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    draw = random.Random(1)
    for _ in range(500):
        a, b = ("".join(draw.choices("abé", k=draw.randint(0, 14))) for _ in range(2))
        assert fuzzy_lines.edit_distance(a, b) == plain(a, b)


def test_lines_of_many_texts_are_split_at_once():
    texts = [None, "", "--- -\n\n  \na b\n*\n c", "\n", "\u00e9 \u00c9, x\t\r\n..", "a\n- -\n b", "A, b " * 300 + "\na b"]
    found = fuzzy_lines.split_lines(texts)
    lines = [(i, k, fuzzy_lines.normal_words(x)) for i, text in enumerate(texts) for k, x in enumerate((text or "").encode().split(b"\n")) if x.strip()]
    assert list(zip(found.row.tolist(), found.line.tolist(), found.n.tolist())) == [(i, k, len(x)) for i, k, x in lines]
    words = [x for _, _, line in lines for x in line]
    assert found.words.tolist() == [xxhash.xxh64_intdigest(x) for x in words]
    joined = [b" ".join(x) for _, _, x in lines]
    assert len(set(zip(joined, found.hash.tolist()))) == len(set(joined)) == len(set(found.hash.tolist()))


def test_majority_bits_of_short_and_long_runs():
    runs = np.array([1, 2, 255, 256, 600, 3, 1000])
    hashes = np.random.default_rng(1).integers(0, 1 << 63, runs.sum()).astype(np.uint64)
    expected = [sum(1 << k for k in range(64) if 2 * sum(int(x) >> k & 1 for x in run) > len(run)) for run in np.split(hashes, np.cumsum(runs)[:-1])]
    assert simhash.majority_bits(hashes, runs).tolist() == expected


def test_lines_are_kept_once(spark, no_docs):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [f"{long}\nOnly here.", f"Other, words!\n{long.upper()}", None, "", "\n\n", f"{long} and more\nother words\nnew",
             "###\n###", "new"]
    docs = make_docs(spark, texts)
    found = {x.doc_id: (x.text, x.n_removed) for x in fuzzy_lines.line_report(docs).collect()}
    assert found == {0: (texts[0], 0), 1: ("Other, words!", 1), 2: (None, 0), 3: ("", 0), 4: ("\n\n", 0), 5: ("new", 2),
                     6: ("###", 1), 7: ("", 1)}
    assert fuzzy_lines.drop_repeated_lines(docs).columns == docs.columns
    assert fuzzy_lines.drop_repeated_lines(docs.union(docs)).count() == 2 * len(texts)
    assert fuzzy_lines.line_report(no_docs).count() == 0


def test_lines_with_changed_words_are_found(spark):
    """Made-up lines of all lengths, and copies with one or two words changed, added or left out, against brute force."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9)))
    lines = []
    for n in [*range(5, 61)] * 3:
        words = [word() for _ in range(n)]
        lines.append(" ".join(words))
        for _ in range(draw.randint(1, 2)):
            at = draw.randrange(len(words))
            words[at: at + draw.randint(0, 1)] = [word()] * draw.randint(0, 1)
        lines.append(" ".join(words))
        words[draw.randrange(len(words))] = word()
        lines.append(" ".join(words))
    near = [(a, b) for a, b in combinations(range(len(lines)), 2) if fuzzy_lines.similar(lines[a], lines[b])]
    few = [(a, b) for a, b in near if b - a == 1]  # the others may have three changes
    found = {x.doc_id: x.n_removed for x in fuzzy_lines.line_report(make_docs(spark, lines)).collect()}
    expected = roots(len(lines), few)
    assert len(few) > 200 and expected == roots(len(lines), near)
    assert [found[i] for i in range(len(lines))] == [int(x != i) for i, x in enumerate(expected)]


def test_repeated_passages(spark, docs, no_docs, texts):
    found = {x.doc_id: x for x in repeats.drop_repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    removed = 0
    for doc, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i: i + 13]), doc) < doc:
                gone |= set(range(i, i + 13))
        removed += len(gone)
        kept = " ".join(x for i, x in enumerate(words) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].text) == (len(words), len(gone), kept)
    assert removed > 100
    assert repeats.drop_repeated_passages(no_docs).count() == 0


def test_many_passages_around_a_common_one(spark):
    """Texts that differ in their last word alone have many passages below one prefix, all of them different."""
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b c d e f g h i j k l "), "id").alias("text"))
    assert repeats.drop_repeated_passages(docs.repartition(8)).agg(F.sum("n_removed")).first()[0] == 0
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    rows = repeats._suffixes(texts, 13, repeats._common_prefixes(texts, 13))
    assert rows.groupBy("prefix").count().agg(F.max("count")).first()[0] == 1


def test_passages_below_common_prefixes(docs, monkeypatch):
    """Results don't depend on which prefixes are common."""
    result = lambda: sorted((x.doc_id, x.n_removed, x.text) for x in repeats.drop_repeated_passages(docs).collect())
    expected = result()
    monkeypatch.setattr(repeats, "COMMON_ROWS", 3)
    monkeypatch.setattr(repeats, "COUNTED", 1.0)
    assert len(repeats._common_prefixes(docs.select(F.col("doc_id").alias("doc"), "text"), 13)) > 0
    assert result() == expected


def test_vector_groups(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(draw.normal(size=(80, 8)))]
    for i in range(80, 240):  # near copies, in groups of different sizes
        base = rows[int(draw.integers(0, 80) ** 2 / 80)]
        rows.append((i, (np.array(base[1]) + draw.normal(size=8) * 0.12 * (i % 3)).tolist(), base[2]))
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [1.0, None], [math.inf] * 8]
    rows += [(240 + i, v, 0) for i, v in enumerate(odd)] + [(250, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumnsRenamed({})
    single = {x.vec_id: np.array(x.embedding, float) for x in table.where("vec_id < 240").collect()}
    unit = np.array([single[i] / np.linalg.norm(single[i]) for i in range(240)])
    near = (unit @ unit.T >= 0.98) & (np.array([x[2] for x in rows[:240]])[:, None] == np.array([x[2] for x in rows[:240]]))
    np.fill_diagonal(near, False)
    expected = roots(240, zip(*np.nonzero(near)))
    for shard in (4096, 25):
        found = {x.vec_id: x for x in embeddings.near_vectors(table, shard_vectors=shard).collect()}
        assert len(found) == len(rows)
        assert [found[i].n_links for i in range(240)] == near.sum(axis=1).tolist()
        assert [found[i].component_id for i in range(240)] == expected
        assert all(found[x[0]].n_links == 0 and found[x[0]].kept for x in rows[240:])
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_rare_links_are_audited(monkeypatch):
    """A search that is too narrow is noticed although hardly any vector has a link."""
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(1500, 32))
    vectors[-5:] = vectors[:5] + draw.normal(size=(5, 32)) * 0.02
    graph = embeddings.Graph(embeddings.unit(vectors))
    beams, within = [], graph.within
    monkeypatch.setattr(graph, "within", lambda q, least, beam: beams.append(beam) or (within(q, least, beam) if beam > 16 else (np.arange(0), np.arange(0))))
    a, b = embeddings.close_pairs(graph, vectors, vectors, 0.98, same=True)
    assert beams == [16, 32]
    assert sorted(zip(a[a < b].tolist(), b[a < b].tolist())) == [(i, 1495 + i) for i in range(5)]


def test_near_copies_with_repeated_and_missing_ids(spark):
    """Of every group one row stays, also where ids are missing or repeated."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (None, a), (3, a), (3, a), (4, a), (None, b), (None, b), (7, c), (7, "other words")]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, key int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((x.doc_id or 0, x.text) for x in kept.collect()) == sorted([(3, a), (0, b), (7, c), (7, "other words")])


def test_words_are_hashed_together():
    """Equal to a call for each word, for words of every length, up to the end of the text."""
    data = random.Random(1).randbytes(3000)
    size = np.arange(70).repeat(3)
    start = np.r_[np.random.default_rng(1).integers(0, 2900, len(size) - 70), 3000 - np.arange(70)]
    size[-70:] = np.arange(70)
    expected = [xxhash.xxh64_intdigest(data[i: i + n]) for i, n in zip(start.tolist(), size.tolist())]
    assert fuzzy_lines.word_hashes(data, start, start + size).tolist() == expected


def test_cells_of_a_bucket_travel_as_one_row():
    draw = np.random.default_rng(5)
    cell, line = draw.integers(0, 900, 3000).astype(np.uint64), draw.integers(0, 60, 3000)
    texts = [f"zeile {x} \u00e9" if x % 3 else None for x in line.tolist()]
    hashes = np.where(line % 3 > 0, line, 0).astype(np.uint64)
    cells = pa.table({"cell": cell, "bits": line.astype(np.uint64), "hash": hashes, "text": pa.array(texts, pa.large_string())})
    halves = [fuzzy_lines._packed_cells(x, 7) for x in (cells.slice(0, 1000), cells.slice(1000))]
    assert [x.num_rows for x in halves] == [7, 7]
    found = []
    for k in range(7):
        rows = fuzzy_lines._shared_cells(pa.Table.from_batches([x.slice(k, 1) for x in halves]))
        found += [tuple(x.values()) for x in rows.to_pylist()]
    distinct = set(zip(cell.tolist(), line.tolist(), hashes.tolist(), texts))
    several = Counter(x[0] for x in distinct)
    assert sorted(found, key=str) == sorted((x for x in distinct if several[x[0]] > 1), key=str)
