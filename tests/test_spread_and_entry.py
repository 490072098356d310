"""Locality price quartiles, branded against unbranded prices and seller entry and exit.

Each operator runs over rows built here, including odd ones, and is compared
with a brute-force Python version of the same definition.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

from fuellake.operators.market import seller_entry_exit
from fuellake.operators.prices import brand_price_gap
from fuellake.operators.reports import price_quartile_report


def lower_quantile(values, p):
    ordered = sorted(values)
    return ordered[max(math.ceil(Decimal(p) * len(ordered)) - 1, 0)]


def test_quartiles_of_locality_medians_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for state in ("SP", "MG", "AC"):
        # SP holds most localities, as one hot state would.
        n = {"SP": 60, "MG": 7, "AC": 1}[state]
        for i in range(n):
            for year in (2023, 2024):
                median = Decimal(rng.choice(range(500, 520))) / 100
                rows.append((f"{state}{i}", state, "GASOLINE_C", year, median, rng.random() < 0.8))
    # An insufficient locality with an extreme median is left out.
    rows.append(("AC_far", "AC", "GASOLINE_C", 2024, Decimal("99.99"), False))
    # A state with no sufficient locality gives no row.
    rows.append(("RR0", "RR", "GASOLINE_C", 2024, Decimal("5.00"), False))
    df = spark.createDataFrame(
        rows,
        "locality_code string, state string, product string, year int, median decimal(12,3), sufficient boolean",
    )
    got = {
        (r["state"], r["product"], r["year"]): r
        for r in price_quartile_report(df).collect()
    }
    cells = defaultdict(list)
    for _, state, product, year, median, sufficient in rows:
        if sufficient:
            cells[(state, product, year)].append(median)
    assert set(got) == set(cells)
    for key, values in cells.items():
        r = got[key]
        q1, q2, q3 = (lower_quantile(values, p) for p in ("0.25", "0.5", "0.75"))
        assert r["localities"] == len(values)
        assert (r["lowest_median"], r["highest_median"]) == (min(values), max(values))
        assert (r["q1"], r["median_of_medians"], r["q3"]) == (q1, q2, q3)
        assert r["iqr"] == q3 - q1
        assert r["relative_iqr"] == float(round((q3 - q1) / q2, 4))


PRICE_SCHEMA = (
    "state string, product string, is_main boolean, tax_id string, observed_on date, "
    "price decimal(10,3), bandeira string, price_valid boolean, locality_matched boolean, "
    "is_survivor boolean"
)


def test_brand_gap_matches_brute_force(spark):
    rng = random.Random(11)
    brands = ["BANDEIRA BRANCA", "bandeira branca ", "Bandeira Branca", "IPIRANGA", "RAIZEN", None, "  "]
    rows = []
    for _ in range(600):
        rows.append(
            (
                rng.choice(["SP", "SP", "SP", "BA"]),
                rng.choice(["GASOLINE_C", "ETHANOL_HYD"]),
                rng.random() < 0.9,
                f"T{rng.randrange(30)}",
                dt.date(2023, rng.choice([1, 2, 3]), rng.randrange(1, 28)),
                Decimal(rng.randrange(450, 700)) / 100,
                rng.choice(brands),
                rng.random() < 0.95,
                rng.random() < 0.95,
                rng.random() < 0.9,
            )
        )
    # A month with branded stations only keeps its row, unbranded side empty.
    rows.append(("RJ", "GASOLINE_C", True, "T1", dt.date(2023, 5, 2), Decimal("6.100"), "SHELL", True, True, True))
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    got = {(r["state"], r["month_start"], r["product"]): r for r in brand_price_gap(df).collect()}

    sides = defaultdict(lambda: {True: [], False: []})
    outlets = defaultdict(lambda: {True: set(), False: set()})
    for state, product, main, tax_id, day, price, brand, valid, matched, survivor in rows:
        if not (valid and matched and survivor and main) or brand is None or not brand.strip():
            continue
        unbranded = brand.strip().upper() == "BANDEIRA BRANCA"
        key = (state, day.replace(day=1), product)
        sides[key][unbranded].append(price)
        outlets[key][unbranded].add(tax_id)
    assert set(got) == set(sides)
    for key, side in sides.items():
        r = got[key]
        u = lower_quantile(side[True], "0.5") if side[True] else None
        b = lower_quantile(side[False], "0.5") if side[False] else None
        assert r["unbranded_median"] == u and r["branded_median"] == b
        assert r["unbranded_observations"] == (len(side[True]) or None)
        assert r["branded_observations"] == (len(side[False]) or None)
        assert r["unbranded_outlets"] == (len(outlets[key][True]) or None)
        assert r["branded_outlets"] == (len(outlets[key][False]) or None)
        if u is None or b is None:
            assert r["gap"] is None and r["relative_gap"] is None
        else:
            assert r["gap"] == u - b
            assert r["relative_gap"] == float(round((u - b) / b, 4))


VOLUME_SCHEMA = (
    "month date, state string, product string, seller_key string, volume_l decimal(30,3), "
    "company string, company_group string"
)


def test_entry_and_exit_match_brute_force(spark):
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(24)]
    rows = []
    # Present throughout: no row.
    rows += [(m, "SP", "DIESEL_S10", "STAY", Decimal(100), "Stay", "G") for m in months]
    # Enters in month 5.
    rows += [(m, "SP", "DIESEL_S10", "NEW", Decimal(5), "New", "G") for m in months[5:]]
    # Leaves after month 10; its later negative adjustments do not keep it in.
    rows += [(m, "SP", "DIESEL_S10", "GONE", Decimal(7), "Gone", "G") for m in months[:11]]
    rows += [(months[15], "SP", "DIESEL_S10", "GONE", Decimal(-3), "Gone", "G")]
    # In for months 3 to 4 only.
    rows += [(m, "SP", "DIESEL_S10", "BRIEF", Decimal(1), "Brief", "G") for m in months[3:5]]
    # Never positive: no row.
    rows += [(months[2], "SP", "DIESEL_S10", "NEG", Decimal(-1), "Neg", "G")]
    # A zero month is not a positive month.
    rows += [(months[0], "SP", "DIESEL_S10", "ZERO", Decimal(0), "Zero", "G")]
    rows += [(m, "SP", "DIESEL_S10", "ZERO", Decimal(2), "Zero", "G") for m in months[1:]]
    # Another market with its own bounds: everyone there from its first to last month.
    rows += [(m, "BA", "DIESEL_S10", "NEW", Decimal(9), "New", "G") for m in months[8:12]]
    df = spark.createDataFrame(rows, VOLUME_SCHEMA)
    got = {(r["state"], r["seller_key"]): r for r in seller_entry_exit(df).collect()}

    positive = defaultdict(list)
    for month, state, product, seller, volume, *_ in rows:
        if volume > 0:
            positive[(state, product, seller)].append(month)
    bounds = defaultdict(list)
    for (state, product, _), ms in positive.items():
        bounds[(state, product)] += ms
    expected = {}
    for (state, product, seller), ms in positive.items():
        lo, hi = min(bounds[(state, product)]), max(bounds[(state, product)])
        entered, exited = min(ms) > lo, max(ms) < hi
        if entered or exited:
            movement = "ENTRADA_E_SAIDA" if entered and exited else "ENTRADA" if entered else "SAIDA"
            expected[(state, seller)] = (min(ms), max(ms), len(set(ms)), movement)
    assert {k: (r["first_month"], r["last_month"], r["months_active"], r["movement"]) for k, r in got.items()} == expected
    assert set(expected) == {("SP", "NEW"), ("SP", "GONE"), ("SP", "BRIEF"), ("SP", "ZERO")}
    assert got[("SP", "GONE")]["volume_l"] == Decimal(77)
