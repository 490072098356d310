"""Deliveries compared, loads audited and market figures per delivery, on rows built here."""

from __future__ import annotations

import datetime as dt

from fuellake import queries as q
from fuellake.operators import deliveries
from fuellake.sources.tables import SOURCE_TABLES

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_rows_kept_added_and_removed_count_repeats(spark):
    rows = [("b1", EARLY, "f", v) for v in "AAB"] + [("b2", LATE, "f", v) for v in "ABBC"]
    rows += [("b0", dt.datetime(2023, 1, 1), "f", "Z"), ("b2", LATE, "new", None), ("b1", EARLY, "gone", "a")]
    raw = spark.createDataFrame(rows, "batch_id string, loaded_at timestamp, source_file string, v string")
    compared = deliveries.compared_rows(raw)
    got = {tuple(r)[1:] for r in deliveries.delivery_changes(compared, "t").collect()}
    assert got == {("f", 3, 4, 2, 2, 1), ("new", 0, 1, 0, 1, 0), ("gone", 1, 0, 0, 0, 1)}
    changed = {(r["v"], r["change"], r["times"]) for r in deliveries.changed_rows(compared).where("source_file = 'f'").collect()}
    assert changed == {("B", "added", 1), ("C", "added", 1), ("A", "removed", 1)}


def test_first_delivery_has_nothing_before_it(spark):
    raw = spark.createDataFrame([("b", EARLY, "f", 1)], "batch_id string, loaded_at timestamp, source_file string, v int")
    row = deliveries.delivery_changes(deliveries.compared_rows(raw), "t").first()
    assert tuple(row) == ("t", "f", 0, 1, 0, 1, 0)


def test_load_audit_statuses_and_chosen_batch(spark):
    ledger = spark.createDataFrame(
        [("b1", "t", "f", 2, EARLY), ("b1", "t", "f", 2, EARLY), ("b1", "t", "g", 1, EARLY), ("b2", "t", "f", 4, LATE), ("b2", "u", "f", 4, LATE)],
        "batch_id string, table_name string, source_file string, row_count long, loaded_at timestamp",
    )
    t = spark.createDataFrame([("b1",)] * 3 + [("b2",)] * 5 + [("b3",)], "batch_id string")
    u = spark.createDataFrame([("b1",)], "batch_id string")
    audit = deliveries.load_audit(ledger, {"t": t, "u": u})
    assert {tuple(r) for r in audit.collect()} == {
        ("b1", "t", 3, 3, "COMPLETE", False),
        ("b1", "u", None, 1, "NOT_LOGGED", False),
        ("b2", "t", 4, 5, "MISMATCH", True),
        ("b2", "u", 4, 0, "NO_ROWS", True),
        ("b3", "t", None, 1, "NOT_LOGGED", False),
        ("b3", "u", None, 0, "NOT_LOGGED", False),
    }
    assert deliveries.tables_without_rows(audit) == ["u"]
    empty = deliveries.load_audit(ledger.limit(0), {"t": t})
    assert not any(r["chosen"] for r in empty.collect())


def test_latest_vintage_equals_the_state_month_mart(spark, tiny):
    vintages = q.market_vintages(spark, tiny)
    columns = ["month", "state", "product", "net_volume", "positive_sellers", "observations", "median"]
    latest = vintages.where("is_latest").select(columns)
    mart = q.mart_state_month(spark, tiny).select(columns)
    assert latest.exceptAll(mart).count() == 0 and mart.exceptAll(latest).count() == 0
    assert vintages.select("batch_id").distinct().count() == 2
    assert vintages.where("NOT is_latest AND net_volume_change IS NOT NULL").count() == 0


def test_equal_deliveries_change_nothing(spark, tmp_path):
    for name in SOURCE_TABLES:
        rows = [(b, t, "f", v) for b, t in (("b1", EARLY), ("b2", LATE)) for v in "AAB"]
        frame = spark.createDataFrame(rows, "batch_id string, loaded_at timestamp, source_file string, v string")
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    changes = q.delivery_changes(spark, str(tmp_path))
    # The deliveries are compared once: the counts come from the written comparison.
    assert all("/compared_" in f for f in changes.inputFiles())
    found = changes.collect()
    assert sorted(tuple(r) for r in found) == [(n, "f", 3, 3, 3, 0, 0) for n in sorted(SOURCE_TABLES)]
