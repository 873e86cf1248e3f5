"""Toxic passages of texts, found by word log-odds that are learned from labelled documents.

Every word gets the log-odds that toxic documents rather than others use it. Its prior is that of its beginning one
step shorter (a beta distribution, the Dirichlet distribution of two classes), so that unseen words
of a known family count, and rare ones hardly do. A scan over a text finds all of its
maximum-scoring passages in linear time (Ruzzo and Tompa 1999). Chance passages of clean texts follow an extreme-value
distribution that grows with a text's length; what exceeds it, over one or several passages, is turned into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.storage import stored
from shelfcast.llm.words import split_terms
from shelfcast.llm.workers import map_arrow

#: Hashed beginnings of words that are counted; the table has this size for any corpus.
BUCKETS = 1 << 20
#: Bytes of the beginnings of a word that are counted besides the whole word.
BEGINNINGS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12)
#: Documents that a beginning's own prior is worth, and what every word of a passage costs.
PRIOR, WORD_COST = 8.0, 2.0
#: Labelled documents that are learned from, and those of them that the distribution of chance passages and the probabilities are fitted on.
LEARNED_ROWS, FITTED_ROWS = 100_000, 20_000
#: Words whose log-odds a task remembers, and words of texts that it looks up at a time.
REMEMBERED_WORDS, SLICE_WORDS = 200_000, 100_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_DECAYS = [x / 10 for x in range(2, 61)]
_MOST, _STEP = 50.0, 0.1


def _beginnings(words: list[bytes]) -> np.ndarray:
    """A row for each word with the buckets of its beginnings, shortest first, and of the whole word; ``BUCKETS`` stands for none."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.array(words, f"S{BEGINNINGS[-1]}").view(np.uint8).reshape(len(words), BEGINNINGS[-1]).astype(np.uint64)
    state, found = np.zeros(len(words), np.uint64), []
    for k in range(BEGINNINGS[-1]):
        state = (state ^ letters[:, k]) * _ODD
        state ^= state >> np.uint64(29)
        if k + 1 in BEGINNINGS:
            found.append(np.where(size > k + 1, state % np.uint64(BUCKETS), np.uint64(BUCKETS)))
    found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) % np.uint64(BUCKETS))
    return np.stack(found, axis=1).astype(np.int64)


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Rows of about ``SLICE_WORDS`` words together, with the words of their first column."""
    for batch in batches:
        texts, start, total = [], 0, 0
        for i, text in enumerate(batch.column(0)):
            texts.append(split_terms(text.as_py()))
            total += len(texts[-1])
            if total >= SLICE_WORDS or i + 1 == batch.num_rows:
                yield batch.slice(start, len(texts)), texts
                texts, start, total = [], i + 1, 0


@dataclass
class WordOdds:
    """Words of each class's documents with every beginning (the last bucket stays empty), and the share of toxic ones."""

    clean: np.ndarray
    toxic: np.ndarray
    share: float

    def of(self, places: np.ndarray) -> np.ndarray:
        """Log-odds of words, from the buckets of their beginnings."""
        return self._follow(self.toxic[places], self.clean[places])

    def without(self, places: np.ndarray, toxic: int) -> np.ndarray:
        """Log-odds of the distinct words of a document that was counted as ``toxic`` or not, without its own part."""
        _, at, own = np.unique(places, return_inverse=True, return_counts=True)
        own = np.where(places < BUCKETS, own[at].reshape(places.shape), 0)
        return self._follow(self.toxic[places] - own * toxic, self.clean[places] - own * (1 - toxic))

    def _follow(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        share = np.full(len(toxic), self.share)
        for bad, good in zip(toxic.T, clean.T):
            share = (bad + PRIOR * share) / (bad + good + PRIOR)
        return np.log(share / (1 - share)) - math.log(self.share / (1 - self.share))


def passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximum-scoring runs of a list of scores, as (score, first, after last), in order.

    None of them can be made longer or shorter with a gain. Only positive scores can begin or end one, so
    the others are summed up at once.
    """
    upto = np.r_[0.0, np.cumsum(scores)]
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, places, and the last run with a smaller sum before
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, first = float(upto[i]), float(upto[i + 1]), i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
        found.append((low, high, first, i + 1, j))
    return [(high - low, first, after) for low, high, first, after, _ in found]


def excess(scores: list[float], n_words: int, decay: float, rate: float) -> float:
    """How far the best passages of a text exceed chance: the largest logarithm of one over the number of such sets that
    clean texts of this length are expected to have, over one, two and more passages; 0 if none does."""
    total, most = 0.0, 0.0
    for i, score in enumerate(sorted(scores, reverse=True), 1):
        total += decay * score - math.log(rate * n_words) + math.log(i)
        most = max(most, total)
    return most


def _scores(words: list[bytes], odds: dict[bytes, float]) -> np.ndarray:
    """What each word adds to a passage. A repeated word counts where it comes first; else harmless ones would add up."""
    scores = np.full(len(words), -WORD_COST)
    firsts = dict(zip(reversed(words), range(len(words) - 1, -1, -1)))
    scores[list(firsts.values())] += [odds[x] for x in firsts]
    return scores


def _word_odds(labelled: DataFrame) -> WordOdds:
    """Count in how many words of each class's documents every beginning occurs; repeats within a document don't count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, words = np.zeros((2, BUCKETS + 1), np.int64), np.zeros(2, np.int64)
        for batch, texts in _in_slices(batches):
            labels = batch.column(1).to_pylist()
            for toxic in (0, 1):
                found = [x for text, label in zip(texts, labels) if label == toxic for x in set(text)]
                words[toxic] += len(found)
                np.add.at(counts[toxic], _beginnings(found), 1)
        counts[:, BUCKETS] = 0
        some = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, some]), *[pa.array(np.r_[words[i], counts[i, some]]) for i in (0, 1)]],
                                         ["bucket", "clean", "toxic"])

    counted = map_arrow(labelled.select("text", "toxic"), run, "bucket long, clean long, toxic long")
    table = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()  # at most BUCKETS + 1 rows
    place, clean, toxic = (table[x].to_numpy() for x in ("bucket", "clean", "toxic"))
    found = WordOdds(np.zeros(BUCKETS + 1, np.int32), np.zeros(BUCKETS + 1, np.int32), 0.5)
    found.clean[place[place >= 0]], found.toxic[place[place >= 0]] = clean[place >= 0], toxic[place >= 0]
    bad, good = int(toxic[place < 0].sum()), int(clean[place < 0].sum())
    found.share = (bad + 1) / (bad + good + 2)
    return found


def _left_out(labelled: DataFrame, found: WordOdds) -> DataFrame:
    """Passage scores of labelled documents by the odds that all others give: ``toxic``, ``n`` and ``scores``."""
    shared = labelled.sparkSession.sparkContext.broadcast(found)  # two counts for each of BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = shared.value
        for batch, texts in _in_slices(batches):
            scores = []
            for words, toxic in zip(texts, batch.column(1).to_pylist()):
                distinct = list(set(words))
                found = _scores(words, dict(zip(distinct, odds.without(_beginnings(distinct), toxic).tolist())))
                scores.append([x[0] for x in passages(found)])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(map(len, texts), pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                                             ["toxic", "n", "scores"])

    return map_arrow(labelled.select("text", "toxic"), run, "toxic int, n long, scores array<double>")


def _chance(clean: DataFrame) -> tuple[float, float]:
    """The decay and rate of chance passages, by maximum likelihood: the best of n words stays below x with
    the probability exp(-rate * n * exp(-decay * x))."""
    best = F.coalesce(F.array_max("scores"), F.lit(0.0))
    sums = clean.where("n > 0").agg(F.count("*"), F.sum(best), *[F.sum(F.col("n") * F.exp(-x * best)) for x in _DECAYS]).first()
    if not sums[0]:
        return 1.0, 1.0
    likely = [sums[0] * math.log(sums[0] / total * decay) - decay * sums[1] for decay, total in zip(_DECAYS, sums[2:])]
    decay, total = max(zip(likely, _DECAYS, sums[2:]))[1:]
    return decay, sums[0] / total


def _logistic(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the share of toxic documents at each ``x``, with a weak prior, by Newton's method."""
    rows, line, keep = np.stack([np.ones_like(x), x], axis=1), np.zeros(2), 1e-3
    loss = lambda w: float((np.logaddexp(0, rows @ w) * (toxic + clean) - toxic * (rows @ w)).sum() + keep / 2 * w @ w)
    for _ in range(100):
        share = 1 / (1 + np.exp(-(rows @ line)))
        slope = rows.T @ (toxic - share * (toxic + clean)) - keep * line
        curve = (rows.T * (share * (1 - share) * (toxic + clean))) @ rows + keep * np.eye(2)
        step = np.linalg.solve(curve, slope)
        while loss(line + step) > loss(line) and np.abs(step).max() > 1e-9:
            step /= 2
        line = line + step
        if np.abs(step).max() < 1e-9:
            break
    return float(line[0]), float(max(line[1], 0.0))


@dataclass
class ToxicityModel:
    """Word odds, the distribution of chance passages, and the line from a text's excess to its log-odds."""

    odds: WordOdds
    decay: float
    rate: float
    intercept: float
    slope: float

    def probability(self, scores: list[float], n_words: int) -> float:
        found = min(excess(scores, n_words, self.decay, self.rate), _MOST) if n_words else 0.0
        return 1 / (1 + math.exp(-(self.intercept + self.slope * found)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        learned_rows: int = LEARNED_ROWS, fitted_rows: int = FITTED_ROWS) -> ToxicityModel:
    """Learn from documents that ``labels`` has with a label of 0 or 1.

    Word odds use ``learned_rows`` of them at most, picked by a hash of their ids, so that their labels fit in every task
    and no text has to travel. Chance passages and probabilities are fitted on ``fitted_rows`` of these, each scored
    by the odds that the other documents give. Other labels, null ones and those of unknown documents are ignored.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(
        F.max(label_col).cast("int").alias("toxic"))
    marked = stored(marked.orderBy(F.xxhash64("_id"), "_id").limit(learned_rows), "labelled")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(marked), "_id")  # at most learned_rows
    few = marked.orderBy(F.xxhash64("_id", F.lit(3)), "_id").limit(fitted_rows)
    odds = _word_odds(labelled)
    scored = stored(_left_out(texts.join(F.broadcast(few), "_id"), odds), "passage-scores")
    decay, rate = _chance(scored.where("toxic = 0"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [round(min(excess(scores, n, decay, rate), _MOST) / _STEP) if n else 0
                     for n, scores in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["toxic", "step"])

    steps = map_arrow(scored, run, "toxic int, step long").groupBy("step").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).toArrow()  # at most _MOST / _STEP rows
    x, toxic, clean = (steps[name].to_numpy().astype(float) for name in ("step", "toxic", "clean"))
    return ToxicityModel(odds, decay, rate, *_logistic(x * _STEP, toxic, clean))


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (the probability that it is toxic) and ``passages``.

    ``passages`` lists the passages that exceed chance, worst first: ``score``, ``first`` word (from 0) and ``n_words``,
    with terms of digits, letters and characters beyond ASCII as words.

    Null and empty texts have no passages and the score of a text with nothing suspicious. Repeated rows get
    equal results; further columns are ignored.
    """
    form = T.StructType.fromDDL("score double, passages array<struct<score: double, first: int, n_words: int>>")
    schema = T.StructType([docs.schema[id_col], *form.fields])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two counts for each of BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        kind = pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int32()), ("n_words", pa.int32())]))
        for batch, texts in _in_slices(batches):
            scores, found = [], []
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list(set().union(*texts).difference(known))
            known.update(zip(new, model.odds.of(_beginnings(new)).tolist()))
            for words in texts:
                runs = passages(_scores(words, known))
                scores.append(model.probability([x[0] for x in runs], len(words)))
                found.append([{"score": x, "first": i, "n_words": j - i} for x, i, j in sorted(runs, reverse=True)
                              if excess([x], len(words), model.decay, model.rate) > 0])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(scores, pa.float64()), pa.array(found, kind)], schema.names)

    return map_arrow(docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id")), run, schema)
