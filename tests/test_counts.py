"""Value counts kept per delivery equal a full recount, and count each delivery once."""

from __future__ import annotations

import datetime as dt

from fuellake.operators.profile import column_profile, top_categories, value_counts
from fuellake.plans import counts
from fuellake.plans.store import TableStore

SCHEMA = "batch_id string, loaded_at timestamp, v string, n int"


def test_a_new_delivery_counts_itself_alone(spark, tmp_path, monkeypatch):
    store, counted = TableStore(spark, str(tmp_path)), []
    monkeypatch.setattr(counts, "value_counts", lambda t, z: counted.append([*t]) or value_counts(t, z))
    first = [("b1", dt.datetime(2024, 1, 1), v, i) for i, v in enumerate(["a", "a", " ", None, "b"])]
    second = [("b2", dt.datetime(2024, 2, 1), v, 1) for v in "abb"]
    mapping = spark.createDataFrame([("x", True), ("x", None)], "k string, flag boolean")
    for rows, new in ((first, ["raw", "map"]), (first + second, ["raw"]), (first + second, [])):
        tables = {"raw": spark.createDataFrame(rows, SCHEMA), "map": mapping}
        found = counts.stored_value_counts(store, tables)
        assert [name for names in counted for name in names] == new
        counted.clear()
        full = value_counts(tables, "UTC")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(column_profile(spark, tables, found).collect()) == sorted(column_profile(spark, tables).collect())
    tops = {(r["table_name"], r["column_name"]): r["top_values"] for r in top_categories(spark, tables, 5, found).collect()}
    assert tops["raw", "v"] == "a (3) | b (3)" and tops["map", "flag"] == "true (1)"
