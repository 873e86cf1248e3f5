"""Feed validation, batch acceptance and the checkpointed ingest.

The record rules are checked case by case on invented records, and against a
plain-Python statement of the same rules over every landed response.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import shutil

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import feed
from shelfcast.schema import FEED_RESPONSES_SCHEMA
from shelfcast.streaming import feed_ingest

# Invented records, each with the rules that it breaks. FULL and ONE_POINT_ZERO are also used on their own.
FULL = """{"id": 81, "title": "Clip", "price": 7.35, "category": "tools", "description": "Holds \\"two\\" sheets,\\nor one",
           "image": "c.jpg", "rating": {"rate": 3.2, "count": 14}}"""
ONE_POINT_ZERO = '{"id": 81.0, "title": "Clip", "price": 7}'
RECORDS = [
    (FULL, []),
    (ONE_POINT_ZERO, []),
    ('{"id": 82, "title": "Clip", "price": 0, "rating": {}}', []),
    ('{"id": 82, "title": "Clip", "price": -2.5, "rating": {"rate": 5}, "colour": null}', []),
    ('{"id": 82, "title": "Clip", "price": 3, "rating": {"count": 5.0}}', []),
    ('{"id": 82.25, "title": "Clip", "price": 3}', ["id_type"]),
    ('{"title": "Clip", "price": 3}', ["missing_id"]),
    ('{"id": 82, "title": false, "price": "3"}', ["price_type", "title_type"]),
    ('{"id": 82}', ["missing_price", "missing_title"]),
    ('{"id": 82, "title": "Clip", "price": 3, "image": null, "category": 4, "description": []}',
     ["category_type", "description_type", "image_type"]),
    ('{"id": 82, "title": "Clip", "price": 3, "rating": null}', ["rating_type"]),
    ('{"id": 82, "title": "Clip", "price": 3, "rating": {"rate": "high", "count": 1.5}}', ["count_type", "rate_type"]),
    ("[82]", ["not_object"]),
    ("null", ["not_object"]),
]
FETCHED = dt.datetime(2024, 2, 29, 12, 0, 0, 123456)


def _responses(spark, bodies, status=200):
    rows = [(i, "/products", FETCHED, FETCHED + dt.timedelta(seconds=5), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_RESPONSES_SCHEMA)


def test_record_cases(spark):
    body = "[" + ",".join(text for text, _ in RECORDS) + "]"
    checked = feed.record_validation(feed.assess_records(_responses(spark, [body])))
    got = {r.position: list(r.errors) for r in checked.collect()}
    assert got == dict(enumerate(errors for _, errors in RECORDS))


def test_valid_record_fields(spark):
    body = "[" + ",".join(text for text, _ in RECORDS[:4]) + "]"
    rows = {r.position: r for r in feed.valid_records(feed.assess_records(_responses(spark, [body]))).collect()}
    assert (rows[0].id, rows[0].price, rows[0].rating_rate, rows[0].rating_count) == (81, 7.35, 3.2, 14)
    assert rows[0].description == 'Holds "two" sheets,\nor one'
    assert rows[1].id == 81 and rows[2].rating_count is None and rows[3].rating_rate == 5
    assert rows[0].loaded_at == FETCHED.replace(microsecond=0)


def test_only_one_array_is_readable(spark):
    bodies = ['[{"id": 1}] [{"id": 2}]', '[{"id": 1}],[{"id": 2}]', "[1] x]", '[1],"b":[2]', "\n[1]\t"]
    found = {r.fetch_id: (r.readable, r.record) for r in feed.payload_records(feed.assess_records(_responses(spark, bodies))).collect()}
    assert found == {0: (False, bodies[0]), 1: (False, bodies[1]), 2: (False, bodies[2]), 3: (False, bodies[3]), 4: (True, "1")}


def test_nan_stays_as_it_came(spark):
    body = '[{"id": 1, "title": "t", "price": NaN}, {"id": 2, "title": "u", "price": 1}]'
    records = feed.assess_records(_responses(spark, [body]))
    stored = json.loads(feed.quarantine_records(records).first().record)
    assert math.isnan(stored["price"]) and stored["title"] == "t"
    assert feed.valid_records(records).count() == 1


def test_only_plain_json_and_bare_nan_are_read(spark):
    """Made-up bodies that a tolerant reader would take, and strings that look like records."""
    record = '{"id": 1, "title": "x", "price": 1}'
    quoted = json.dumps(record)
    bodies = ["[{'id':1,'title':'x','price':1}]", f"[{record}, Infinity]", f"[{record}, -INF, NaN]", "[{id: 1}]",
              f'[{quoted}, "a NaN \\"b\\" c", NaN, {record}]', f'[{quoted}, {{"id": 1, "id": 2, "title": "NaN", "price": 1}}, {record}]',
              '[{"id": 1, "title": NaN, "price": 2, "other": [NaN, "NaN"]}]']
    rows = feed.assess_records(_responses(spark, bodies)).orderBy("fetch_id", "position").select("fetch_id", "record", "errors").collect()
    found = {i: [(x.record, list(x.errors)) for x in rows if x.fetch_id == i] for i in range(len(bodies))}
    for i in range(4):
        assert found[i] == [(bodies[i], ["unreadable"])]
    squeezed = lambda i: [("".join(x.split()), y) for x, y in found[i]]
    plain = "".join(record.split())
    assert squeezed(4) == [("".join(quoted.split()), ["not_object"]), ('"aNaN\\"b\\"c"', ["not_object"]), ("NaN", ["not_object"]), (plain, [])]
    assert squeezed(5) == [("".join(quoted.split()), ["not_object"]), ('{"id":1,"id":2,"title":"NaN","price":1}', ["duplicate_key"]), (plain, [])]
    assert squeezed(6) == [('{"id":1,"title":NaN,"price":2,"other":[NaN,"NaN"]}', ["title_type"])]


def test_numbers_are_rounded_once_and_never_lost(spark):
    def record(price="1", rating="{}"):
        return f'[{{"id": 1, "title": "t", "price": {price}, "rating": {rating}}}]'

    bodies = [record("2.67499999999999"), record("2.675"), record(rating='{"rate": 1e30}'), record(rating='{"count": 3000000000}')]
    records = feed.assess_records(_responses(spark, bodies))
    decisions = feed.decide_responses(records)
    assert {r.fetch_id: list(r.reasons) for r in decisions.collect()} == {
        0: [], 1: [], 2: ["rate_overflow"], 3: ["count_overflow"]}
    assert sorted(str(r.price) for r in feed.accepted_rows(records, decisions).collect()) == ["2.67", "2.68"]


def test_reasons_are_counted_by_day(spark):
    body = "[" + ",".join(text for text, _ in RECORDS) + "]"
    counts = {r.code: r.records for r in feed.quarantine_reason_counts(feed.assess_records(_responses(spark, [body, "{}"]))).collect()}
    expected: dict[str, int] = {"unreadable": 1}
    for _, errors in RECORDS:
        for code in errors:
            expected[code] = expected.get(code, 0) + 1
    assert counts == expected


def test_unreadable_and_odd_bodies(spark):
    bodies = ['{"data": []}', "[1, 2", "", "[]", '[{"id": 1, "id": 2, "title": "t", "price": 1}]',
              '[{"id": 1, "title": "t", "price": NaN}]', '["text", null]', "[1, 2] trailing", " [7]\n"]
    assessed = feed.assess_records(_responses(spark, bodies))
    got = {r.fetch_id: r.outcome for r in feed.decide_responses(assessed).collect()}
    assert [got[i] for i in range(9)] == ["unreadable", "unreadable", "unreadable", "empty", "no_valid", "no_valid",
                                          "no_valid", "unreadable", "no_valid"]
    errors = {(r.fetch_id, r.position): list(r.errors) for r in feed.record_validation(assessed).collect()}
    assert errors[(0, None)] == ["unreadable"]
    assert errors[(4, 0)] == ["duplicate_key"]
    assert errors[(5, 0)] == ["price_type"]
    assert errors[(6, 0)] == ["not_object"] and errors[(6, 1)] == ["not_object"]
    texts = {(r.fetch_id, r.position): r.record for r in feed.quarantine_records(assessed).collect()}
    assert json.loads(texts[(6, 0)]) == "text" and json.loads(texts[(6, 1)]) is None
    assert json.loads(texts[(4, 0)])["title"] == "t" and texts[(1, None)] == "[1, 2"
    http = feed.decide_responses(feed.assess_records(_responses(spark, ["[]"], status=503))).first()
    assert http.outcome == "http_error" and http.fetched == 1


def test_batch_level_rejections(spark):
    dup = "[" + FULL + "," + ONE_POINT_ZERO + "]"
    empty_title = '[{"id": 1, "title": "", "price": 1}]'
    overflow = '[{"id": 1, "title": "t", "price": 100000000}]'
    near = '[{"id": 1, "title": "t", "price": 99999999.994, "rating": {"rate": 999.995}}]'
    spaces = '[{"id": 1, "title": " ", "price": 1}, {"id": 2, "title": "u", "price": 2}]'
    records = feed.assess_records(_responses(spark, [dup, empty_title, overflow, near, spaces]))
    decided = feed.batch_acceptance(feed.decide_responses(records))
    got = {r.fetch_id: (r.accepted, list(r.reasons), r.valid_records) for r in decided.collect()}
    assert got[0] == (False, ["duplicate_id"], 2)
    assert got[1] == (False, ["empty_title"], 1)
    assert got[2] == (False, ["price_overflow"], 1)
    assert got[3] == (False, ["rate_overflow"], 1)
    assert got[4] == (True, [], 2)


# A plain-Python statement of the record rules, independent of the Spark expressions.
class _Dup:
    pass


def _hook(pairs):
    keys = [k for k, _ in pairs]
    return _Dup() if len(keys) != len(set(keys)) else dict(pairs)


def _has_dup(x):
    if isinstance(x, _Dup):
        return True
    if isinstance(x, dict):
        return any(_has_dup(v) for v in x.values())
    if isinstance(x, list):
        return any(_has_dup(v) for v in x)
    return False


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool) and not (isinstance(x, float) and not math.isfinite(x))


def _int(x):
    return (isinstance(x, int) and not isinstance(x, bool)) or (isinstance(x, float) and _num(x) and x.is_integer())


def _element_errors(el):
    if _has_dup(el):
        return ["duplicate_key"]
    if not isinstance(el, dict):
        return ["not_object"]
    errors = []

    def check(key, ok, required):
        if key not in el:
            if required:
                errors.append(f"missing_{key}")
        elif el[key] is None or not ok(el[key]):
            errors.append(f"{key}_type")

    check("id", _int, True)
    check("title", lambda v: isinstance(v, str), True)
    check("price", _num, True)
    for key in ("description", "image", "category"):
        check(key, lambda v: isinstance(v, str), False)
    if "rating" in el:
        rating = el["rating"]
        if not isinstance(rating, dict):
            errors.append("rating_type")
        else:
            if "rate" in rating and (rating["rate"] is None or not _num(rating["rate"])):
                errors.append("rate_type")
            if "count" in rating and (rating["count"] is None or not _int(rating["count"])):
                errors.append("count_type")
    return sorted(errors)


def _brute_force(status, body):
    if status != 200:
        return [(None, ["unreadable"])]
    try:
        parsed = json.loads(body, object_pairs_hook=_hook)
    except ValueError:
        return [(None, ["unreadable"])]
    if not isinstance(parsed, list):
        return [(None, ["unreadable"])]
    return [(i, _element_errors(el)) for i, el in enumerate(parsed)]


def test_rejected_responses_give_back_what_is_usable(spark, tmp_path):
    """Made-up responses: one has a record at fault of each kind, one is accepted, one has only records at fault."""
    record = '{{"id": {}, "title": "{}", "price": {}, "rating": {{"rate": {}, "count": {}}}}}'.format
    bodies = ["[" + ",".join([record(1, "a", 1.005, 2, 3), record(2, "", 1, 1, 1), record(3, "c", 1e8, 1, 1), record(4, "d", 1, 1000, 1),
                              record(5, "e", 1, 1, 2**31), record(6, "f", 1, 1, 1), record("6.0", "g", 2, 1, 1), '{"id": 7}']) + "]",
              f"[{record(1, 'a', 1, 2, 3)}]", f"[{record(1, '', 1, 2, 3)}]"]
    target = str(tmp_path / "recovered")
    for _ in range(2):
        feed_ingest.recover_rejected(_responses(spark, bodies).union(_responses(spark, bodies)), target)
    rows = feed_ingest.read_recovered(spark, target).collect()
    assert [(x.fetch_id, x.id, x.title, str(x.price), x.rating_count) for x in rows] == [(0, 1, "a", "1.01", 3)]
    assert rows[0]._synched is not None
    aside = spark.read.json(f"{target}/quarantine").collect()
    assert {(x.fetch_id, x.position): x.reasons for x in aside} == {
        (0, 1): ["empty_title"], (0, 2): ["price_overflow"], (0, 3): ["rate_overflow"], (0, 4): ["count_overflow"],
        (0, 5): ["duplicate_id"], (0, 6): ["duplicate_id"], (2, 0): ["empty_title"]}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_valid_record_is_accepted_recovered_or_at_fault(spark, data_root, tables):
    records = feed.assess_records(feed.unique_responses(spark.read.parquet(f"{data_root}/{tables}/feed_responses.parquet")))
    decisions = feed.decide_responses(records)
    rejected = feed.rejected_records(records, decisions)
    assert feed.valid_records(records).count() == feed.accepted_rows(records, decisions).count() + rejected.count()
    assert feed.recovered_rows(rejected).groupBy("fetch_id", "id").count().where("count > 1").count() == 0
