"""The copy of the history by product holds every row once, and one product's rows are read without the rest."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.plans import catalogue as jobs
from shelfcast.sources import clustered
from shelfcast.sources.tables import read_table

from .conftest import assert_same_rows, rows_of


def test_rows_are_copied_once_and_found(spark, sf001, tmp_path):
    history, target = read_table(spark, sf001, "product_history"), str(tmp_path / "copy")
    times = sorted(x[0] for x in history.select("_synched").distinct().collect())
    middle = times[len(times) // 2]
    for part in (history.where(F.col("_synched") <= F.lit(middle).cast("timestamp_ntz")), history, history):
        clustered.add_new_rows(part, target)
    assert len(list((tmp_path / "copy").iterdir())) == 2
    rare = history.groupBy("id").count().orderBy("count", "id").first().id
    found = clustered.rows_of(spark, target, (rare, -1))
    assert rows_of(found.collect()) == rows_of(history.where(F.col("id") == rare).collect())
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < history.count() / 2
    assert rows_of(clustered._read(spark, target).collect()) == rows_of(history.collect())


def test_price_history_of_a_product(spark, sf001, odd, tmp_path):
    for root in (sf001, odd):
        assert_same_rows(jobs.product_price_history(spark, root, work_dir=str(tmp_path)), root, jobs.PRODUCT_PRICE_HISTORY_SQL, ["product_history"])
