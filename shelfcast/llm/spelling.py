"""Spelling variants: rare words that differ from a frequent one by a single letter.

Words that are one edit apart are found by asymmetric q-chunks (Qin et al. 2011). The longer word is cut into two
disjoint chunks, its halves, and a single edit leaves one of them as it was. The other word offers its grams of the same
lengths. Only those that lie within one place of a chunk can match it, so only these are joined. Chunks that many words
have, such as common endings, are joined together with what is left of the words but for one letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored
from shelfcast.llm.workers import map_arrow

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it sends them on.
HELD_WORDS = 200_000
#: Words and grams of one chunk from which it is common.
COMMON_CHUNK = 200
_LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))


def word_counts(docs: DataFrame, min_length: int = 1, text_col: str = "text") -> DataFrame:
    """Every ``word`` of at least ``min_length`` letters and ``n``, how often the texts have it.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with only A-Z in lower case. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")
                held.update(LETTERS.findall(text))
                if len(held) > HELD_WORDS:
                    yield table(held)
                    held.clear()
        yield table(held)

    def table(held: Counter[str]) -> pa.RecordBatch:
        found = {x: n for x, n in held.items() if len(x) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return map_arrow(docs.select(text_col), run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _without_one(rest: Column) -> Column:
    """A string without each of its letters in turn: ``at``, its place, and ``rest``."""
    return F.when(F.length(rest) > 0, F.transform(F.sequence(F.lit(1), F.length(rest)), lambda i: F.struct(
        i.alias("at"), F.concat(F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, F.length(rest))).alias("rest"))))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words (``word``, ``n``) that are one inserted, deleted or replaced letter apart, once each.

    Columns: ``word``, ``n``, ``other`` and ``other_n``; ``word`` is the longer one, or the first of two of equal length.
    """
    keys = ["size", "half", "chunk"]
    length, half = F.length("word"), F.floor(F.length("word") / 2).cast("int")
    whole = lambda i, chunk, rest: F.struct(F.lit(i).alias("half"), chunk.alias("chunk"), rest.alias("rest"))
    cut = lambda a, n: F.substring("word", F.lit(a) if isinstance(a, int) else a, n)
    chunks = words.select("word", "n", length.alias("size"), F.explode(F.array(
        whole(0, cut(1, half), cut(half + 1, length)), whole(1, cut(half + 1, length), cut(1, half)))).alias("x")).select("word", "n", "size", "x.*")
    # A word that is ``fewer`` letters shorter has the second half so much earlier.
    grams = []
    for fewer in (0, 1):
        half = F.floor((length + fewer) / 2).cast("int")
        grams += [F.struct((length + fewer).alias("size"), F.lit(fewer).alias("fewer"), x.alias("x")) for x in (
            whole(0, cut(1, half), cut(half + 1, length)), whole(1, cut(half + 1 - fewer, length), cut(1, half - fewer)))]
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(*grams)).alias("g")).select(
        "other", "other_n", "g.size", "g.fewer", "g.x.*")
    common = stored(chunks.select(*keys).union(grams.select(*keys)).groupBy(*keys).agg(F.count("*").alias("met"))
                    .where(F.col("met") > COMMON_CHUNK).select(*keys), "common-chunks")

    plain = chunks.join(common, keys, "left_anti").join(grams.drop("rest"), keys)
    # Below a common chunk, the rests of two words of one length are equal without the same letter. A shorter rest equals the longer one without some letter.
    short = chunks.join(common, keys, "left_semi").withColumn("x", F.explode(_without_one(F.col("rest")))).select("word", "n", *keys, "x.*")
    other = grams.join(common, keys, "left_semi")
    even = other.where("fewer = 0").withColumn("x", F.explode(_without_one(F.col("rest")))).select("other", "other_n", "fewer", *keys, "x.*")
    pairs = [
        plain,
        short.join(even, [*keys, "at", "rest"]),
        short.join(other.where("fewer = 1"), [*keys, "rest"]),
    ]
    columns = ["word", "n", "other", "other_n"]
    found = pairs[0].where(F.expr("fewer = 1 or word < other")).select(*columns)
    for x in pairs[1:]:
        found = found.union(x.where(F.expr("fewer = 1 or word < other")).select(*columns))
    # A word can meet another by both halves, or without either of two equal letters.
    return found.where(F.levenshtein("word", "other", 1) == 1).distinct()


def group_variants(words: DataFrame, ratio: float = 5) -> DataFrame:
    """Each word (``word``, ``n``) with the frequent word that it is taken for a variant of.

    ``form`` is the most frequent word one edit away (of equals, the first in code-point order) if it is at least ``ratio`` times as
    frequent, else null; ``form_n`` is its count. ``root`` is where the forms lead in the end, the word itself if it has
    none. ``n_near`` counts the words one edit away. Null words and counts are ignored; a repeated word's counts are added up.
    """
    words = stored(words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best = both.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    formed = stored(words.join(best.drop("n"), "word", "left").withColumn("form_n", -F.col("best.less")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n") >= ratio * F.col("n"), F.col("best.form")).alias("form"),
        F.when(F.col("form_n") >= ratio * F.col("n"), F.col("form_n")).alias("form_n")), "word-forms")

    # Counts grow along the forms, so paths are short and end. Each round doubles the steps that a root is away.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "word-roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
        if not moved:
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
