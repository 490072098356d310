"""Fuel choice, common ownership and station histories on worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fuellake import queries as q
from fuellake.operators.market import group_concentration, market_share
from fuellake.operators.outlets import outlet_history
from fuellake.operators.prices import ethanol_parity, matched_price_index

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_ethanol_pays_up_to_the_exact_parity(spark):
    day, station = dt.date(2024, 1, 9), "1" * 14
    rows = [
        ("SP", station, day, "ETHANOL_HYD", "3.500"), ("SP", station, day, "GASOLINE_C", "5.000"),
        ("SP", "2" * 14, day, "ETHANOL_HYD", "3.501"), ("SP", "2" * 14, day, "GASOLINE_C", "5.000"),
        ("SP", station, dt.date(2024, 1, 20), "ETHANOL_HYD", "3.000"), ("SP", station, dt.date(2024, 1, 20), "ETHANOL_HYD", "4.000"),
        ("SP", station, dt.date(2024, 1, 20), "GASOLINE_C", "5.000"),
        ("SP", "3" * 14, day, "ETHANOL_HYD", "1.000"), ("SP", "4" * 13, day, "ETHANOL_HYD", "1.000"),
        ("SP", "4" * 13, day, "GASOLINE_C", "5.000"), ("RJ", station, day, "GASOLINE_C", "5.000"),
    ]
    frame = spark.createDataFrame(
        [(*r[:4], Decimal(r[4])) for r in rows], "state string, tax_id string, observed_on date, product string, price decimal(20,3)"
    )
    (row,) = ethanol_parity(frame).collect()
    assert tuple(row)[:5] == ("SP", JAN, 3, 2, 2)
    assert row["ethanol_pays_pct"] == pytest.approx(200 / 3) and row["median_ratio"] == pytest.approx(0.7)


def test_common_ownership_adds_to_concentration(spark):
    rows = [(m, "SP", "G", k, k, None, Decimal(v)) for m in (JAN, FEB) for k, v in (("A", 40), ("B", 30), ("C", 30))]
    sellers = spark.createDataFrame(
        rows, "month date, state string, product string, seller_key string, company string, company_group string, volume_l decimal(20,3)"
    )
    groups = spark.createDataFrame(
        [("B", "Z", None, None), ("C", "Z", FEB, None), ("C", "OLD", None, dt.date(2023, 12, 31)), ("B", "Y", None, JAN)],
        "seller_key string, company_group string, valid_from date, valid_to date",
    )
    found = {r["month"]: tuple(r)[3:] for r in group_concentration(market_share(sellers), groups).collect()}
    # In January B belongs to Y and C to nobody; from February on both belong to Z.
    assert found[JAN] == (3, pytest.approx(3400), pytest.approx(3400), "A", pytest.approx(40))
    assert found[FEB] == (2, pytest.approx(5200), pytest.approx(3400), "Z", pytest.approx(60))


def test_stations_through_four_deliveries(spark):
    times = {f"b{i}": dt.datetime(2024, i, 1, 12) for i in range(1, 5)}
    a, b, c = "1" * 14, "2" * 14, "3" * 14
    held = [
        ("b1", a, "Azul"), ("b1", a, "VERDE"), ("b2", a, "verde "), ("b2", a, "AZUL"), ("b2", a, None), ("b3", a, "AZUL"), ("b4", a, "AZUL"),
        ("b2", b, None), ("b4", b, "Nao informada"), ("b3", c, "X"), ("b4", "123", "X"),
    ]
    frame = spark.createDataFrame([(k, times[k], t, v) for k, t, v in held], "batch_id string, loaded_at timestamp, cnpj string, bandeira string")
    got = {(r["tax_id"], r["from_batch"]): tuple(r)[2:] for r in outlet_history(frame).collect()}
    assert got == {
        (a, "b1"): ("b2", dt.date(2024, 1, 1), "AZUL | VERDE", "INITIAL", False),
        (a, "b3"): ("b4", dt.date(2024, 3, 1), "AZUL", "REBRANDED", True),
        (b, "b2"): ("b2", dt.date(2024, 2, 1), "", "APPEARED", False),
        (b, "b4"): ("b4", dt.date(2024, 4, 1), "", "APPEARED", True),
        (c, "b3"): ("b3", dt.date(2024, 3, 1), "X", "APPEARED", False),
    }


def test_index_follows_stations_surveyed_in_both_months(spark):
    a, b, c = "1" * 14, "2" * 14, "3" * 14
    rows = [
        (1, a, "4"), (1, b, "5"), (2, a, "5"), (2, b, "4"), (2, c, "9"), (4, a, "6"), (4, a, "4"), (4, c, "18"),
        (5, b, "7"), (6, b, "7.7"), (6, "short", "1"),
    ]
    frame = spark.createDataFrame(
        [("SP", "G", True, t, dt.date(2024, m, 3), Decimal(p)) for m, t, p in rows],
        "state string, product string, is_main boolean, tax_id string, observed_on date, price decimal(20,3)",
    )
    got = [tuple(r)[2:] for r in matched_price_index(frame).orderBy("month").collect()]
    month = lambda m: dt.date(2024, m, 1)
    near = pytest.approx
    assert got == [
        (month(1), 0, None, near(100), month(1)),
        (month(2), 2, near(1), near(100), month(1)),
        (month(4), 2, near(2**0.5), near(100 * 2**0.5), month(1)),
        (month(5), 0, None, near(100), month(5)),
        (month(6), 1, near(1.1), near(110), month(5)),
    ]


def test_every_analysis_is_written_as_its_job_returns_it(spark, tiny):
    found = {r["analysis"]: r["rows"] for r in q.analysis_run(spark, tiny).collect()}
    assert len(found) == 13
    for name in ("top_sellers_year", "price_top_bottom", "comparable_localities"):
        job = getattr(q, name)(spark, tiny)
        table = q._pipeline_store(spark, tiny, "analyses").read(name)
        assert sorted(map(str, table.collect())) == sorted(map(str, job.collect()))
        assert found[name] == job.count()
