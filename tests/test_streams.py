"""Continuous catalogue tables equal their batch versions after late rows, copies and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from shelfcast.schema import FEED_RESPONSES_SCHEMA
from shelfcast.streaming import feed_ingest

from .conftest import rows_of


@pytest.fixture(scope="module")
def landed(data_root, tmp_path_factory):
    """The history cut into six files in append (``_synched``) order."""
    table = pq.read_table(f"{data_root}/sf0.01/product_history.parquet").sort_by("_synched")
    staged = tmp_path_factory.mktemp("staged")
    size = table.num_rows // 6 + 1
    for i in range(6):
        pq.write_table(table.slice(i * size, size), staged / f"{i:02d}.parquet")
    return staged


def _run_in_two_parts(staged, tmp_path, start):
    landing = tmp_path / "landing"
    landing.mkdir(parents=True)
    files = sorted(staged.glob("*.parquet"))
    for f in files[:3]:
        shutil.copy(f, landing / f.name)
    start(str(landing))
    for f in files[3:]:
        shutil.copy(f, landing / f.name)
    start(str(landing))


def _history_from(spark, staged):
    return spark.read.parquet(str(staged))


def _responses(spark, n: int, path: str, first: int = 0):
    """Made-up responses with one valid record each, as one file."""
    rows = [(i, "/p", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), 200, f'[{{"id": {i}, "title": "t", "price": 1}}]')
            for i in range(first, first + n)]
    table = spark.createDataFrame(rows, FEED_RESPONSES_SCHEMA).toPandas()
    pq.write_table(pa.Table.from_pandas(table, preserve_index=False), path, coerce_timestamps="us")


def test_streams_take_old_files_and_refuse_changed_ones(spark, tmp_path):
    landing, target = tmp_path / "landing", str(tmp_path / "target")
    landing.mkdir()
    for i, (n, days) in enumerate([(5, 0), (4, 9), (2, 0)]):
        _responses(spark, n, f"{landing}/{i}.parquet", first=10 * i)
        when = time.time() - 86_400 * days
        os.utime(f"{landing}/{i}.parquet", (when, when))
        feed_ingest.ingest_feed(spark, str(landing), target)
        assert feed_ingest.read_history(spark, target).count() == [5, 9, 11][i]
    _responses(spark, 7, f"{landing}/0.parquet")
    with pytest.raises(ValueError, match="changed"):
        feed_ingest.ingest_feed(spark, str(landing), target)


def test_quarantine_reads_batches_with_a_folder_for_each_epoch(spark, tmp_path):
    target = str(tmp_path / "t")
    _responses(spark, 4, f"{tmp_path}/feed_responses.parquet")
    feed_ingest.ingest_responses(spark.read.parquet(f"{tmp_path}/feed_responses.parquet"), target)
    batch = spark.read.parquet(f"{target}/load_log").first().ingest_batch
    folder = tmp_path / "t" / "quarantine" / f"ingest_batch={batch}" / "batch_epoch=77"
    folder.mkdir()
    (folder / "part.json").write_text('{"fetch_id": 1, "position": 0, "record": "{}", "errors": ["missing_id"]}')
    assert [(x.fetch_id, x.batch_epoch, x.ingest_batch) for x in feed_ingest.read_quarantine(spark, target).collect()] == [(1, 77, batch)]
