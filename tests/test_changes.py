"""Price changes, versions, repair, growth and gaps against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest

from shelfcast.operators import audits, prices
from shelfcast.operators.changes import deduplicated, product_versions
from shelfcast.plans import changes
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import read_current

from .conftest import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["price_change_events", "product_versions", "deduplicated_history", "snapshot_changes",
                                  "sale_periods", "price_cut_check", "category_price_index", "withdraw_loads"])
def test_equals_sql(spark, data_root, tmp_path, name, tables):
    root = f"{data_root}/{tables}"
    work = {"work_dir": str(tmp_path)} if name in ("deduplicated_history", "withdraw_loads") else {}
    found = getattr(changes, name)(spark, root, **work)
    assert_same_rows(found, root, getattr(changes, f"{name.upper()}_SQL"), ["product_history", "catalog_snapshot"])
    if name == "deduplicated_history":
        assert audits.duplicate_rows(found).count() == 0


def _history(spark, rows):
    """History rows of invented products: (id, load time, price)."""
    from shelfcast.schema import HISTORY_SCHEMA

    return spark.createDataFrame(
        [(i, "t", Decimal(price), "c", None, None, None, None, at, at) for i, at, price in rows], HISTORY_SCHEMA)


def test_cuts_look_back_over_silent_months(spark):
    """The price that held when the 30 days began may come from a load long before."""
    start = dt.datetime(2025, 1, 5, 8)
    days = [(0, 10), (1, 12), (2, 11), (130, 13), (160, 10.5), (160.5, 12), (190.5, 11.5), (191, 9)]
    rows = [(1, start + dt.timedelta(days=x), str(price)) for x, price in days]
    loads = {at: Decimal(price) for _, at, price in rows}
    found = {x.cut_at: x for x in prices.price_cuts(_history(spark, [*rows, *rows, (1, start, "-3")])).collect()}
    expected = {}
    for before, at in zip(list(loads), list(loads)[1:]):
        if loads[at] < loads[before]:
            since = max((x for x in loads if x <= at - dt.timedelta(days=30)), default=start)
            expected[at] = min(price for x, price in loads.items() if since <= x < at)
    assert {at: x.lowest_price for at, x in found.items()} == expected
    assert all(x.genuine == (x.new_price < x.lowest_price) for x in found.values())


def test_cuts_of_a_busy_product_are_found_by_running_minima(spark, sf001):
    """A frame that moves along with the row is read again for each row, which takes the square of a busy product's loads."""
    plan = changes.price_cut_check(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "RowFrame" in plan and "RangeFrame" not in plan


def test_repair_holds_no_rows_before_they_are_dealt(spark, sf001):
    """Nearly every row is one of its own, so grouping them where they are read would fill memory and merge nothing."""
    plan = deduplicated(read_table(spark, sf001, "product_history"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_versions_are_found_without_sending_the_texts_of_all_loads(spark, sf001):
    """Windows order loads by price and a number for their texts; these are joined to the versions at the end."""
    plan = changes.product_versions(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    windows = [x for x in plan.splitlines() if "Window [lag(" in x]
    assert windows and not any("title" in x or "_state.description" in x for x in windows)


def test_versions_of_one_moment_and_of_missing_texts(spark):
    """Invented loads: a null and a text that change places are a new version, and of rows that tie the greatest counts."""
    from shelfcast.schema import HISTORY_SCHEMA

    at = [dt.datetime(2025, 1, x) for x in range(1, 5)]
    rows = [(at[0], "a", "x", None), (at[1], "a", None, "x"), (at[2], "a", None, "x"), (at[2], "a", "c", None), (at[2], "a", "b", "z"), (at[3], "a", "c", None)]
    history = spark.createDataFrame([(1, title, Decimal(2), category, text, None, None, None, x, x) for x, title, category, text in rows], HISTORY_SCHEMA)
    found = sorted((x.valid_from, x.valid_to, x.category, x.description) for x in product_versions(history).collect())
    assert found == [(at[0], at[1], "x", None), (at[1], at[2], None, "x"), (at[2], None, "c", None)]


def test_withdrawn_and_remaining_rows_are_the_history(spark, odd, tmp_path):
    changes.withdraw_loads(spark, odd, work_dir=str(tmp_path))
    parts = [read_current(spark, x) for x in sorted(glob.glob(f"{tmp_path}/withdraw_loads/*/[hw]*"))]
    history = spark.read.schema(parts[0].schema).parquet(f"{odd}/product_history.parquet")
    assert parts[0].unionByName(parts[1]).exceptAll(history).count() == 0
    assert sum(x.count() for x in parts) == history.count()


def test_second_run_loads_nothing(spark, odd, tmp_path):
    first = changes.load_and_transform(spark, odd, work_dir=str(tmp_path)).collect()
    assert changes.load_and_transform(spark, odd, work_dir=str(tmp_path)).collect() == first
    assert len({x.product_id for x in first}) == len(first)
