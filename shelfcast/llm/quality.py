"""Quality rules for documents, and verdicts on the hosts that they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.storage import stored
from shelfcast.llm.words import split_words
from shelfcast.llm.workers import map_arrow

MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a text is rejected.
MAX_REPEATED = 50
#: Softer rules: characters per word, symbols per word, and the part of lines that repeat an earlier one.
WORD_CHARS = (2.5, 12.0)
MAX_SYMBOLS = 0.1
MAX_DUP_LINES = 0.3
#: Hosts of which more than this part fails, after shrinking, aren't trusted with texts that break a softer rule.
MAX_HOST_RATE = 0.1

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts that the rules need, in the order n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    words = split_words(text)
    if not words:
        return (0,) * len(_COUNTS)
    data = text.encode("utf-8", "surrogatepass")
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(text) - spaces, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    if len(words) < 4:
        return 0
    numbers = {x: i for i, x in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # else three of them fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, at, n = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = n[at] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k: k + len(repeated)] |= repeated
    return int(covered.sum())


def _measured(docs: DataFrame, text_col: str, host_col: str, columns: list[str]) -> DataFrame:
    """``doc`` (a struct of ``columns``), ``host``, the counts and what the rules say."""
    inside = columns.index(text_col) if text_col in columns else None  # such a text needn't travel twice
    rows = docs.select(F.struct(*[docs[x] for x in columns]).alias("doc"), docs[host_col].alias("host"),
                       *[docs[text_col].alias("text")] * (inside is None))
    names = ["doc", "host", *_COUNTS]
    schema = T.StructType([*rows.schema.fields[:2], *[T.StructField(x, T.LongType()) for x in _COUNTS]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2) if inside is None else batch.column(0).field(inside)
            counts = np.array([text_counts(x.as_py()) for x in texts], np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, counts.T.copy())], names)

    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    per_word = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    garbled = ~per_word.between(*WORD_CHARS) | (F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
    return map_arrow(rows, run, schema).withColumn("base_failed", base).withColumn(
        "garbled", F.col("base_failed") | garbled).withColumn(
        "failed", F.col("garbled") | (F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines")))


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host, its documents, failures and ``host_rate``, the failure rate shrunk towards that of all hosts.

    The prior is the beta distribution with the mean and variance of the hosts' own rates
    (method of moments), worth at least two documents. A host with few documents stays near the mean.
    """
    hosts = stored(measured.groupBy("host").agg(
        F.count("*").alias("host_docs"), F.count_if("failed").alias("host_failed")), "host-failures")
    rate = F.col("host_failed") / F.col("host_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("var"))
    weight = F.greatest(F.coalesce(F.col("mean") * (1 - F.col("mean")) / F.expr("nullif(var, 0)") - 1, F.lit(1e6)), F.lit(2.0))
    prior = prior.select("mean", weight.alias("weight"))
    return stored(hosts.join(F.broadcast(prior)).select(  # the prior is one row
        "host", "host_docs", "host_failed",
        ((F.col("host_failed") + F.col("mean") * F.col("weight")) / (F.col("host_docs") + F.col("weight"))).alias("host_rate"),
    ), "host-rates")


def _judged(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    named = hosts.withColumnRenamed("host", "_host")
    return measured.join(named, F.col("host").eqNullSafe(F.col("_host"))).withColumn("kept", kept())


def kept() -> Column:
    """A good host loses what fails a base rule; a bad one also loses texts with odd words or many symbols.

    Repeated lines count against the host, but not against a text, of which the lines that aren't repeated are worth keeping.
    """
    return ~F.when(F.col("host_rate") > MAX_HOST_RATE, F.col("garbled")).otherwise(F.col("base_failed"))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its id, the counts, ``base_failed``, ``failed``, ``host_rate`` and ``kept``.

    Null and empty texts have no words and fail. Documents without a host are judged as one
    host. Repeated rows are counted and returned each for itself; further columns are ignored.
    """
    measured = stored(_measured(docs, text_col, host_col, [id_col]), "quality")
    return _judged(measured, host_rates(measured)).select(
        F.col("doc")[id_col].alias(id_col), *_COUNTS, "base_failed", "failed", "host_rate", "kept")


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the report keeps, unchanged."""
    hosts = host_rates(_measured(docs, text_col, host_col, [host_col]))
    return _judged(_measured(docs, text_col, host_col, docs.columns), hosts).where("kept").select("doc.*")
