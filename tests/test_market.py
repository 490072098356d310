"""Shares, ranks and concentration on hand-worked markets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fuellake.operators.market import (
    concentration_year,
    market_concentration,
    market_share,
    market_totals,
)

MONTH = dt.date(2023, 1, 1)
SCHEMA = (
    "month date, state string, product string, seller_key string, volume_l decimal(30,3), "
    "negative_rows bigint, company string, company_group string"
)


def sellers(spark, volumes, month=MONTH):
    rows = [
        (month, "SP", "GASOLINE_C", f"S{i}", Decimal(v), 1 if v < 0 else 0, f"C{i}", "G")
        for i, v in enumerate(volumes)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_totals_and_concentration_of_the_worked_market(spark):
    df = sellers(spark, [50, 30, 15, 5, -10])
    t = market_totals(df).collect()[0]
    assert (t["net_volume"], t["positive_volume"], t["positive_sellers"], t["negative_rows"]) == (
        Decimal("90.000"), Decimal("100.000"), 4, 1
    )
    c = market_concentration(market_share(df)).collect()[0]
    assert c["sellers"] == 4
    assert c["hhi"] == pytest.approx(3650)
    assert c["top3_share"] == pytest.approx(95)
    assert c["leader_company"] == "C0"
    assert c["band"] == "ALTA_CONCENTRACAO"


@pytest.mark.parametrize(
    "volumes, hhi, band",
    [
        ([25, 25, 25, 25], 2500, "ALTA_CONCENTRACAO"),
        ([20, 20, 15, 15, 10, 10, 5, 5], 1500, "CONCENTRACAO_MODERADA"),
        ([10] * 10, 1000, "BAIXA_CONCENTRACAO"),
        ([7], 10000, "ALTA_CONCENTRACAO"),
    ],
)
def test_band_limits_are_judged_exactly(spark, volumes, hhi, band):
    c = market_concentration(market_share(sellers(spark, volumes))).collect()[0]
    assert c["hhi"] == pytest.approx(hhi)
    assert c["band"] == band
    assert 10000 / c["sellers"] <= c["hhi"] <= 10000


def test_equal_sellers_rank_by_key_and_shares_sum_to_100(spark):
    shares = market_share(sellers(spark, [3, 3, 3])).orderBy("rank").collect()
    assert [r["seller_key"] for r in shares] == ["S0", "S1", "S2"]
    assert sum(r["share"] for r in shares) == pytest.approx(100, abs=1e-9)


def test_market_with_only_negative_balances_has_no_concentration(spark):
    df = sellers(spark, [-4, -1])
    assert market_share(df).count() == 0
    t = market_totals(df).collect()[0]
    assert t["positive_sellers"] == 0 and t["positive_volume"] is None


def test_annual_concentration_drops_negative_months(spark):
    jan = sellers(spark, [10], dt.date(2023, 1, 1))
    feb = sellers(spark, [-4], dt.date(2023, 2, 1))
    c = concentration_year(jan.unionByName(feb)).collect()[0]
    assert c["volume_l"] == Decimal(10)
    assert c["companies"] == 1 and c["hhi"] == 10000
