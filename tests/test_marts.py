"""Reconciliation statuses and locality-mart flags on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fuellake.operators.marts import volume_reconciliation

VOLUMES = (
    "month date, year int, state string, state_valid boolean, reconciliation_group string, "
    "volume decimal(20,3), volume_present boolean"
)
SALES = "year int, state string, reconciliation_group string, volume decimal(20,3), volume_valid boolean"


def test_each_status_of_the_worked_cases(spark):
    cases = {"AA": (101, 100, 12), "BB": (102, 100, 12), "CC": (100, 100, 11), "DD": (100, None, 12), "EE": (0, 0, 12)}
    vol_rows, sale_rows = [], []
    for state, (seller, locality, months) in cases.items():
        for m in range(months):
            share = Decimal(seller) if m == 0 else Decimal(0)
            vol_rows.append((dt.date(2023, m + 1, 1), 2023, state, True, "G", share, True))
        if locality is not None:
            sale_rows.append((2023, state, "G", Decimal(locality), True))
    # A row outside the group and an invalid state are left out.
    vol_rows.append((dt.date(2023, 1, 1), 2023, "N/A", False, "G", Decimal(5), True))
    sale_rows.append((2023, "FF", "UNMAPPED", Decimal(5), True))
    got = {
        r["state"]: r["status"]
        for r in volume_reconciliation(
            spark.createDataFrame(vol_rows, VOLUMES), spark.createDataFrame(sale_rows, SALES)
        ).collect()
    }
    assert got == {
        "AA": "COMPATIVEL",
        "BB": "DIVERGENCIA_DE_ESCOPO",
        "CC": "PERIODO_INCOMPLETO",
        "DD": "SEM_BASE_COMPARAVEL",
        "EE": "DIVERGENCIA_DE_ESCOPO",
    }
