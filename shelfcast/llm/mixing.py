"""Mixing sources to target weights: capped water-filling and seeded repetitions, in Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored
from shelfcast.llm.words import WORD_PATTERN

#: Documents above this part of their source, 31 at most, are chosen before the others fill up the target.
LARGE_PART = 1 / 32
_STEP_BITS, _STEPS = 10, 4
_DRAW_BITS = _STEP_BITS * _STEPS


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Per ``source``: ``source_size`` and ``target``, in words.

    Sources take the weights in turn, in code-point order with null last. They share ``share``
    times all words by weight; a source whose part exceeds ``max_epochs`` times its size is
    clamped there, and the excess goes to the others by weight until none is above. In order of
    limit per weight, the clamped sources come first, so that running sums give the level at
    which this ends. One row per source meets in a task, never the documents.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (turn % len(weights) + 1).cast("int"))
    limit, every = F.col("source_size") * F.lit(float(max_epochs)), Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    clamped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - clamped) / others
    return (
        table.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(every))
        .select("source", "source_size",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def _chosen(large: DataFrame) -> DataFrame:
    """Per source, the draws of the large documents that are taken once more (``chosen``), and their ``words``.

    Those with a draw below ``large_below`` are, if the small documents can make up the difference to the
    target. Else single ones and pairs change sides, in the order of their draws, whenever that brings the target nearer.
    """
    units = large.groupBy("source", "draw").agg(
        F.sum("size").alias("size"), F.first("large_below").alias("below"), F.first("wanted").alias("wanted"),
        F.first("source_size").alias("source_size"))
    sources = units.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("docs"), F.first("below").alias("below"),
        F.first("wanted").alias("wanted"), (F.first("source_size") - F.sum("size")).alias("small"))
    off = "greatest({0} - wanted, wanted - small - {0}, 0D)"
    change = "if((s.taken & shiftleft(1L, {0})) = 0, 1, -1) * docs[{0}].size"
    words = f"s.words + {change.format('m.i')} + if(m.i = m.j, 0L, {change.format('m.j')})"
    flipped = "s.taken ^ shiftleft(1L, m.i) ^ if(m.i = m.j, 0L, shiftleft(1L, m.j))"
    places = "sequence(0, size(docs) - 1)"
    moves = f"flatten(transform({places}, i -> transform(sequence(i, size(docs) - 1), j -> struct(i, j))))"
    start = (f"struct(aggregate({places}, 0L, (a, i) -> a + if(docs[i].draw < below, shiftleft(1L, i), 0L)) as taken, "
             "aggregate(docs, 0L, (a, x) -> a + if(x.draw < below, x.size, 0L)) as words)")
    step = f"(s, m) -> if({off.format(f'({words})')} < {off.format('s.words')}, struct({flipped} as taken, {words} as words), s)"
    return (
        sources.withColumn("moves", F.expr(moves)).withColumn("s", F.expr(start))
        .withColumn("s", F.expr(f"aggregate(flatten(array_repeat(moves, 3)), s, {step})"))
        .select("source", F.expr(f"transform(filter({places}, i -> (s.taken & shiftleft(1L, i)) != 0), i -> docs[i].draw)").alias("chosen"),
                F.col("s.words").alias("words"))
    )


def _repetitions(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, what decides how often each of its documents is taken.

    All are taken ``whole`` times. Those that are taken once more have a draw among the ``chosen``
    if they are large, else below ``cut``, or at it if ``at_cut``. ``cut`` is the draw up to which the
    small documents make up the words that are still missing. It is found by digits:
    each step sums the words for each next digit and keeps the one where the target is reached.
    """
    ratio = F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(0.0))
    plan = targets.select("*", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("part"))
    plan = plan.select("*", (F.col("part") * (1 << _DRAW_BITS)).cast("long").alias("large_below"))
    plan = stored(plan, "mix-sources")
    named = plan.withColumnRenamed("source", "_source")
    drawn = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "size", "draw", "source_size", "large_below", (F.col("part") * F.col("source_size")).alias("wanted"),
        is_large().alias("large"))
    large = stored(_chosen(drawn.where("large")), "mix-large")
    state = stored(
        named.join(large, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            F.col("_source").alias("key"), F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("last"),
            F.greatest(F.col("part") * F.col("source_size") - F.coalesce("words", F.lit(0)), F.lit(0.0)).alias("missing")),
        "mix-cut")
    small = drawn.where("not large").select("source", "size", "draw")
    for step in range(1, _STEPS + 1):
        digits = F.shiftright("draw", _DRAW_BITS - _STEP_BITS * step)
        here = small.join(state, F.col("source").eqNullSafe(F.col("key"))
                          & (F.shiftright("draw", _DRAW_BITS - _STEP_BITS * (step - 1)) == F.col("cut")))
        words = here.groupBy("source", digits.alias("digit")).agg(
            F.sum("size").alias("words"), F.first("missing").alias("missing"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        end = F.max("digit").over(Window.partitionBy("source"))
        state = stored(
            words.select("*", running.alias("upto"), end.alias("end"))
            .where((F.col("upto") >= F.col("missing")) | (F.col("digit") == F.col("end")))
            .groupBy("source").agg(F.min_by(F.struct("digit", "words", "upto", "missing"), "digit").alias("x"))
            .select(F.col("source").alias("key"), F.col("x.digit").alias("cut"), F.col("x.words").alias("last"),
                    (F.col("x.missing") - F.col("x.upto") + F.col("x.words")).alias("missing")),
            "mix-cut")
    large = large.select(F.col("source").alias("_large"), "chosen")
    return stored(
        plan.join(state, F.col("source").eqNullSafe(F.col("key")), "left")
        .join(large, F.col("source").eqNullSafe(F.col("_large")), "left").select(
            F.col("source").alias("_source"), "source_size", "target", "whole", "chosen",
            F.coalesce("cut", F.lit(0)).alias("cut"),
            F.coalesce(F.col("missing") * 2 >= F.greatest("last", F.lit(1)), F.lit(False)).alias("at_cut")),
        "mix-plan")


def is_large() -> Column:
    return F.col("size") > F.col("source_size") * LARGE_PART


def repetitions(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc`` (the whole row), ``size``, ``source_size``, ``target``, ``copies``.

    A document is taken a whole number of times, which differs by one at most within a source.
    Which documents are taken once more depends on a hash of the seed, the id and the text,
    so reruns agree; it makes each source's words meet its target to about one small document. A source of few
    documents comes as near as changes of one or two of them bring it.

    Null and empty texts have size 0. Null is a source of its own, the last one. Repeated
    rows are taken equally often. Names of further columns can't clash, as the row stays a struct.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 64 - _DRAW_BITS)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), draw.alias("draw"))
    sizes = stored(rows.select("source", "size", "draw"), "mix-sizes")
    plan = _repetitions(sizes, source_targets(sizes, weights, share, max_epochs))
    small = (F.col("draw") < F.col("cut")) | ((F.col("draw") == F.col("cut")) & F.col("at_cut"))
    more = F.when(is_large(), F.array_contains("chosen", F.col("draw"))).otherwise(small)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc", "size", "source_size", "target", (F.col("whole") + more.cast("long")).alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, with its own columns."""
    taken = repetitions(docs, weights, share, max_epochs, seed, id_col, text_col, source_col)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
