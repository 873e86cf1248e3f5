"""Snapshot files: conversion, per-file acceptance, redelivery, CSV round trip and loading."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import snapshots
from shelfcast.plans import snapshots as jobs
from shelfcast.schema import SNAPSHOT_COLUMNS, SNAPSHOT_ROWS_SCHEMA
from shelfcast.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from shelfcast.streaming import snapshot_load


def _line(load_id, row_no, **fields):
    """An invented landed line; keyword arguments replace single fields with test text."""
    base = {"id": str(row_no), "title": f"item {row_no}", "price": "10.00", "category": "toys", "description": "d",
            "image": "i", "rating_rate": "4.5", "rating_count": "12", "loaded_at": "2025-06-01 08:00:00"}
    base.update(fields)
    return (load_id, 1748764800, row_no, *[base[c] for c in SNAPSHOT_COLUMNS])


def test_conversion_cases(spark):
    lines = [
        _line(1, 1, price="109.94999999999999", rating_count="120.0"),
        _line(1, 2, price="4,5"),
        _line(1, 3, price="123456789.5"),
        _line(1, 4, rating_rate="999.995", title="  padded \"quoted\"\nline  "),
        _line(1, 5, category="", description="", rating_rate="", rating_count=""),
        _line(1, 6, price="2.675", loaded_at="2025-13-01 00:00:00"),
        _line(1, 7, id="7.5", rating_count="3.5"),
        _line(1, 8, price="-0.005", title="   "),
    ]
    out = {r.row_no: r for r in snapshots.coerced_lines(snapshots.convert_lines(
        spark.createDataFrame(lines, SNAPSHOT_ROWS_SCHEMA))).collect()}
    assert out[1].price == Decimal("109.95") and out[1].rating_count == 120 and out[1].bad_fields == []
    assert out[2].price is None and out[2].bad_fields == ["price"]
    assert out[3].bad_fields == ["price"]
    assert out[4].bad_fields == ["rating_rate"] and out[4].title == '  padded "quoted"\nline  '
    assert out[5].category is None and out[5].rating_rate is None and out[5].bad_fields == []
    assert out[6].price == Decimal("2.68") and out[6].bad_fields == ["loaded_at"]
    assert out[7].bad_fields == ["id", "rating_count"]
    assert out[8].price == Decimal("-0.01") and out[8].title == "   "
    assert out[1].loaded_at == dt.datetime(2025, 6, 1, 8)


def test_file_acceptance_reasons(spark):
    lines = [_line(1, 1), _line(1, 2),
             _line(2, 1, id="5"), _line(2, 2, id="5"),
             _line(3, 1, title=""), _line(3, 2, price="x"),
             _line(4, 1, rating_count="")]
    got = {r.load_id: (r.accepted, list(r.reasons), r.lines) for r in snapshots.file_acceptance(
        snapshots.convert_lines(spark.createDataFrame(lines, SNAPSHOT_ROWS_SCHEMA))).collect()}
    assert got == {1: (True, [], 2), 2: (False, ["duplicate_id"], 2), 3: (False, ["bad_value", "null_required"], 2),
                   4: (True, [], 1)}


_DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")


def _cents(text, limit):
    if not _DECIMAL.match(text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < limit else None


def _convert(row):
    """Plain-Python conversion of one landed line: (converted fields, bad field names)."""
    out, bad = {}, []
    for c in SNAPSHOT_COLUMNS:
        text = row[c]
        if text == "":
            out[c] = None
            continue
        if c == "id":
            value = int(text) if re.match(r"^[+-]?\d+$", text) else None
        elif c == "price":
            value = _cents(text, 10**8)
        elif c == "rating_rate":
            value = _cents(text, 1000)
        elif c == "rating_count":
            value = int(Decimal(text)) if re.match(r"^[+-]?\d+(\.0*)?$", text) else None
            if value is not None and not -(2**31) <= value < 2**31:
                value = None
        elif c == "loaded_at":
            try:
                value = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if re.match(
                    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", text) else None
            except ValueError:
                value = None
        else:
            value = text
        out[c] = value
        if value is None:
            bad.append(c)
    return out, sorted(bad)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_conversion_matches_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.load_id, r.row_no): r for r in jobs.coerce_snapshot_types(spark, root).collect()}
    table = pq.read_table(f"{root}/snapshot_rows.parquet").to_pylist()
    assert len(got) == len({(r["load_id"], r["row_no"]) for r in table})
    for row in table:
        values, bad = _convert(row)
        mine = got[(row["load_id"], row["row_no"])]
        assert list(mine.bad_fields) == bad
        for c in SNAPSHOT_COLUMNS:
            assert getattr(mine, c) == values[c], (row, c)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_duplicates_and_nulls_match_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    table = pq.read_table(f"{root}/snapshot_rows.parquet").to_pandas()
    ids = table[table["id"].str.match(r"^[+-]?\d+$")].assign(idn=lambda t: t["id"].astype("int64"))
    counts = ids.groupby(["load_id", "idn"]).size()
    expected = {(int(k[0]), int(k[1])): int(v) for k, v in counts[counts >= 2].items()}
    got = {(r.load_id, r.id): r.occurrences for r in jobs.batch_duplicate_ids(spark, root).collect()}
    assert got == expected
    nulls = {(r.load_id, r.column): r.missing for r in jobs.batch_null_violations(spark, root).collect()}
    for c in ("id", "title", "price"):
        per_file = table[table[c] == ""].groupby("load_id").size()
        for load_id, n in per_file.items():
            assert nulls.pop((int(load_id), c)) == n
    assert nulls == {}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_redelivered_files_match_plain_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    table = pq.read_table(f"{root}/snapshot_rows.parquet").to_pandas()
    content = {}
    for load_id, group in table.groupby("load_id"):
        lines = frozenset(tuple(r) for r in group.drop(columns=["load_id"]).itertuples(index=False))
        content.setdefault((group["batch_epoch"].iloc[0], lines), []).append(int(load_id))
    expected = {min(v): len(v) for v in content.values() if len(v) >= 2}
    got = {r.first_load_id: r.copies for r in jobs.redelivered_snapshot_files(spark, root).collect()}
    assert got == expected


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    lines = [_line(1, 1, title='  commas, "quotes"\nand newlines  ', description=""),
             _line(1, 2, title="plain", rating_rate="", rating_count="", category=" spaced ")]
    rows = snapshots.convert_lines(spark.createDataFrame(lines, SNAPSHOT_ROWS_SCHEMA)).select(*SNAPSHOT_COLUMNS)
    write_snapshot_csv(rows, str(tmp_path / "export"))
    back = read_snapshot_csv(spark, str(tmp_path / "export"))
    assert sorted(back.collect()) == sorted(rows.collect())
    with open(next((tmp_path / "export").glob("*.csv")), encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(SNAPSHOT_COLUMNS)


def test_csv_export_is_newest_accepted_file(spark, sf001, tmp_path):
    exported = jobs.snapshot_csv_export(spark, sf001, work_dir=str(tmp_path))
    acceptance = jobs.snapshot_batch_acceptance(spark, sf001).where("accepted")
    newest = acceptance.orderBy(F.desc("batch_epoch"), F.desc("load_id")).first().load_id
    converted = jobs.coerce_snapshot_types(spark, sf001).where(F.col("load_id") == newest).select(*SNAPSHOT_COLUMNS)
    assert sorted(exported.collect()) == sorted(converted.collect())


def test_load_checks_whole_files_and_loads_each_once(spark, sf001, tmp_path):
    target = str(tmp_path / "load")
    source = f"{sf001}/snapshot_rows.parquet"
    snapshot_load.load_snapshots(spark, source, target)
    snapshot_load.load_snapshots(spark, source, target)
    history = snapshot_load.read_history(spark, target)
    acceptance = jobs.snapshot_batch_acceptance(spark, sf001)
    accepted_lines = acceptance.where("accepted").agg(F.sum("lines")).first()[0]
    assert history.count() == accepted_lines
    log = snapshot_load.read_load_log(spark, target)
    assert log.agg(F.sum("loaded")).first()[0] == accepted_lines
    assert log.count() == acceptance.count()


def test_snapshot_csv_file_load(spark, tmp_path):
    lines = [_line(1, 1, title='a, "b"\nc', description=""), _line(1, 2, rating_count="120.0"), _line(1, 3)]
    rows = snapshots.convert_lines(spark.createDataFrame(lines, SNAPSHOT_ROWS_SCHEMA)).select(*SNAPSHOT_COLUMNS)
    write_snapshot_csv(rows, str(tmp_path / "file"))
    target = str(tmp_path / "target")
    decision = snapshot_load.load_snapshot_file(spark, str(tmp_path / "file"), target, load_id=7)
    assert (decision.accepted, decision.lines) == (True, 3)
    snapshot_load.load_snapshot_file(spark, str(tmp_path / "file"), target, load_id=7)
    loaded = snapshot_load.read_history(spark, target).drop("_synched")
    assert sorted(loaded.collect()) == sorted(rows.collect())
    bad = [_line(2, 1, id="9"), _line(2, 2, id="9")]
    write_snapshot_csv(spark.createDataFrame(bad, SNAPSHOT_ROWS_SCHEMA).select(*SNAPSHOT_COLUMNS), str(tmp_path / "bad"))
    rejected = snapshot_load.load_snapshot_file(spark, str(tmp_path / "bad"), target, load_id=8)
    assert (rejected.accepted, list(rejected.reasons)) == (False, ["duplicate_id"])
    assert snapshot_load.read_history(spark, target).count() == 3


def test_file_load_adds_to_a_loaded_history(spark, sf001, tmp_path):
    target = str(tmp_path / "target")
    snapshot_load.load_snapshots(spark, f"{sf001}/snapshot_rows.parquet", target)
    before = snapshot_load.read_history(spark, target).count()
    line = spark.createDataFrame([_line(0, 1)], SNAPSHOT_ROWS_SCHEMA)
    write_snapshot_csv(line.select(*SNAPSHOT_COLUMNS), str(tmp_path / "file"))
    snapshot_load.load_snapshot_file(spark, str(tmp_path / "file"), target, load_id=0)
    assert snapshot_load.read_history(spark, target).count() == before + 1


def test_number_text_ends_with_the_number(spark):
    lines = [_line(1, 1, id="12\n"), _line(1, 2, price="1.5\n"), _line(1, 3)]
    found = snapshots.coerced_lines(snapshots.convert_lines(spark.createDataFrame(lines, SNAPSHOT_ROWS_SCHEMA))).collect()
    assert {r.row_no: list(r.bad_fields) for r in found} == {1: ["id"], 2: ["price"], 3: []}


def test_malformed_snapshot_csv_fails_the_read(spark, tmp_path):
    # An invented snapshot file whose second data line has one field too many.
    folder = tmp_path / "broken"
    folder.mkdir()
    header = ",".join(SNAPSHOT_COLUMNS)
    good = '1,ring,10.00,jewelry,"a, b",img,4.5,12,2025-06-01 08:00:00'
    bad = "2,band,11.00,jewelry,d,img,4.5,12,2025-06-01 08:00:00,extra"
    (folder / "part-0.csv").write_text("\n".join([header, good, bad]) + "\n", encoding="utf-8")
    from shelfcast.sources.snapshot_csv import read_snapshot_lines

    with pytest.raises(Exception):
        read_snapshot_lines(spark, str(folder), load_id=1).collect()
    fine = tmp_path / "fine"
    fine.mkdir()
    (fine / "part-0.csv").write_text("\n".join([header, good]) + "\n", encoding="utf-8")
    rows = read_snapshot_lines(spark, str(fine), load_id=1).collect()
    assert [(r.id, r.description, r.row_no) for r in rows] == [("1", "a, b", 1)]
