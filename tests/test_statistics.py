"""Exact lower quantiles, against a brute-force computation on random groups."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from fuellake.functions import exact_quantiles


def brute_quantile(values, p):
    ordered = sorted(values)
    k = math.ceil(Decimal(p) * len(ordered))
    return ordered[max(k, 1) - 1]


def test_median_of_four_is_the_lower_middle(spark):
    df = spark.createDataFrame([("a", v) for v in (1, 2, 3, 4)], "g string, v int")
    row = exact_quantiles(df, ["g"], "v", {"m": "0.5"}).collect()[0]
    assert row["m"] == 2


def test_deciles_and_quartiles_of_the_worked_example(spark):
    prices = ["5.0", "5.1", "5.2", "5.3", "5.4", "5.5", "5.6", "9.0"]
    df = spark.createDataFrame([("a", Decimal(p)) for p in prices], "g string, v decimal(20,3)")
    row = exact_quantiles(df, ["g"], "v", {"m": "0.5", "p10": "0.1", "p90": "0.9", "p25": "0.25", "p75": "0.75"}).collect()[0]
    assert (row["m"], row["p10"], row["p90"], row["p25"], row["p75"]) == tuple(
        Decimal(x) for x in ("5.3", "5.0", "9.0", "5.1", "5.5")
    )


def test_matches_brute_force_on_random_groups_with_repeats_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for g in range(40):
        for _ in range(rng.randint(1, 60)):
            rows.append((f"g{g}", rng.choice([None, rng.randint(0, 12)])))
    rows.append(("all_null", None))
    df = spark.createDataFrame(rows, "g string, v int")
    probs = {"p10": "0.1", "p25": "0.25", "m": "0.5", "p90": "0.9", "p30": "0.3"}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, p in probs.items():
            assert got[g][name] == brute_quantile(values, p), (g, name)
