"""Files and values that real deliveries hold: damaged archives, odd JSON, digits-only batch ids.

All contents are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from fuellake.functions.parse import parse_decimal
from fuellake.operators.market import market_share
from fuellake.operators.profile import column_profile
from fuellake.plans.store import TableStore, default_lake_root
from fuellake.sources import bronze

FILES = "path string, content binary, length long"


def test_only_blank_lines_are_skipped():
    text = "a;b\n;\n\n1;2\n" + "x" * 200_000 + ";3\n"
    rows = list(bronze._rows_of(io.BytesIO(text.encode()), "utf-8", ";", False))
    assert [len(r) for r in rows] == [2, 2, 2] and rows[0] == [None, None]


def test_exponents_are_no_plain_decimals(spark):
    frame = spark.createDataFrame([("1e3",), ("5.49",), ("-120",), ("1.234,5",)], "t string")
    got = [r[0] for r in frame.select(parse_decimal("t")).collect()]
    assert got == [None, Decimal("5.490"), Decimal("-120.000"), Decimal("1234.500")]


def test_share_of_a_single_seller_is_at_most_100(spark):
    frame = spark.createDataFrame(
        [(datetime(2024, 1, 1).date(), "SP", "X", "a", "a", "g", Decimal("21061.531"))],
        "month date, state string, product string, seller_key string, company string, company_group string, "
        "volume_l decimal(20,3)",
    )
    assert market_share(frame).first()["share"] == 100.0


def test_timestamps_of_one_second_are_distinct(spark):
    times = [(datetime(2024, 1, 1, 0, 0, 0, n),) for n in (1, 2, 2)]
    row = column_profile(spark, {"t": spark.createDataFrame(times, "at timestamp")}).first()
    assert row["distinct_values"] == 2


def test_batch_ids_of_digits_stay_text(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in (1, 2):
        store.publish_part("t", spark.createDataFrame([(n, "007")], "n int, batch_id string"), "batch_id", "007")
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "007")]


def test_lake_root_of_a_url_ignores_the_working_directory(spark, monkeypatch, tmp_path):
    before = default_lake_root(spark, "hdfs://lake/tables")
    monkeypatch.chdir(tmp_path)
    assert default_lake_root(spark, "hdfs://lake/tables") == before
