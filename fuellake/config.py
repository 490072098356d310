"""Run parameters of the model, with the defaults of the published analysis."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every operator of one rebuild.

    ``batch_id`` None means the latest batch of each raw table. ``run_at``
    None means the load time of the price batch, which keeps a rebuild of the
    same batch repeatable.
    """

    first_year: int = 2022
    last_year: int = 2024
    batch_id: str | None = None
    run_at: datetime | None = None
    # Coverage sufficiency of a locality-year price cell.
    min_outlets: int = 3
    min_weeks: int = 4
    # Interquartile fence factor for price outliers.
    iqr_factor: Decimal = Decimal("1.5")
    # Share of the gasoline price up to which ethanol is cheaper to drive on.
    ethanol_parity: Decimal = Decimal("0.7")
    # Reconciliation: months needed for a full year, tolerance in percent.
    full_year_months: int = 12
    tolerance_pct: Decimal = Decimal("1")
    # HHI band limits: below the first is low, below the second moderate.
    hhi_moderate: int = 1500
    hhi_high: int = 2500
    top_k: int = 10
    top_n_leaders: int = 3
    share_sum_tolerance: Decimal = Decimal("0.01")
    top_values: int = 5
    # Rows of each table that a quick profile looks at.
    profile_sample_rows: int = 100_000
    # Lookup tables at or below this many rows are broadcast to every task.
    broadcast_max_rows: int = 200_000
    company_groups: tuple[str, ...] | None = field(default=None)

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)
