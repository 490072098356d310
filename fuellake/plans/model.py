"""The published model of one batch, composed lazily from the raw tables.

``FuelModel`` wires the operators together. Every attribute is a lazy
DataFrame built once per model; nothing runs until an action or a write.
The only eager work at construction is choosing each raw table's batch,
which returns one aggregated row per table to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.config import Settings
from fuellake.operators import conform, dimensions, gaps, market, marts, outlets, prices, references
from fuellake.operators import profile, quality, reports
from fuellake.operators.audit import locality_match_audit
from fuellake.plans.store import TableStore
from fuellake.sources.tables import (
    Batch,
    RawTables,
    batch_rows,
    choose_batch,
    resolve_columns,
    with_row_identity,
)

# Tables profiled by default: the raw sources, the mappings and the expected inputs.
PROFILED_RAW_TABLES = (
    "fuel_prices",
    "seller_volumes",
    "locality_sales",
    "outlet_registry",
    "product_map",
    "company_groups",
    "attribute_dictionary",
    "expected_inputs",
)
# Raw tables whose rows need a stable identity, to pick one among repeats or to deal the rows of a hot key.
IDENTIFIED = ("fuel_prices", "seller_volumes", "locality_sales", "outlet_registry")


class FuelModel:
    """Silver tables, dimensions, facts and marts of one batch."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        settings: Settings | None = None,
        stage_store: TableStore | None = None,
        batches: Mapping[str, Batch] | None = None,
    ):
        """``stage_store``, when given, receives the typed price table on first use.

        The typed price table feeds every price statistic through several
        branches (counts, quantiles, fences); writing it once and reading it
        back parses the raw survey once instead of once per branch, and later
        stages restart from the files after a lost executor. Models of the same
        files, batches and settings share one written table.

        ``batches`` fixes the batch of raw tables; one without rows then counts
        as empty instead of failing.
        """
        self.spark = spark
        self.raw = raw
        self.settings = settings or Settings()
        self.stage_store = stage_store
        self._batches: dict[str, Batch] = dict(batches or {})

    # -- batches -----------------------------------------------------------
    @property
    def batches(self) -> dict[str, Batch]:
        """The chosen batch of every raw source table that is present."""
        return {
            name: self.batch(name)
            for name in ("fuel_prices", "seller_volumes", "locality_sales", "outlet_registry")
            if getattr(self.raw, name) is not None
        }

    def batch(self, name: str) -> Batch:
        """The chosen batch of one raw table, decided on first use only."""
        if name not in self._batches:
            self._batches[name] = choose_batch(self.raw.table(name), name, self.settings.batch_id)
        return self._batches[name]

    def batch_of(self, name: str) -> DataFrame:
        df = self.raw.table(name)
        if name in IDENTIFIED:
            df = with_row_identity(df)
        return resolve_columns(batch_rows(df, self.batch(name)), name)

    @property
    def run_at(self) -> datetime:
        if self.settings.run_at is not None:
            return self.settings.run_at
        return self.batch("fuel_prices").loaded_at

    @property
    def batch_id(self) -> str:
        return self.batch("fuel_prices").batch_id

    @property
    def _years(self) -> tuple[int, int]:
        return self.settings.first_year, self.settings.last_year

    @cached_property
    def _max_rows(self) -> int | None:
        """Row limit for broadcasting the product mapping: checked once per model.

        When the cleaned mapping fits, every per-source slice of it fits too,
        so later joins broadcast without counting again (limit 0 means
        "already checked"); otherwise they are planned as ordinary joins.
        """
        from fuellake.operators.keys import fits

        return 0 if fits(self.ref_product_map, self.settings.broadcast_max_rows) else None

    @cached_property
    def _price_rows(self) -> int:
        """Raw price rows of the batch: decides how many tasks sort the observations."""
        return batch_rows(self.raw.table("fuel_prices"), self.batch("fuel_prices")).count()

    def use_published(self, store: TableStore, names: list[str]) -> "FuelModel":
        """Read the named stages from written tables instead of recomputing them.

        Later stages then start from the files, which both shortens their
        plans and cuts the lineage a lost executor would have to recompute.
        """
        for name in names:
            self.__dict__[name] = store.read(name)
        return self

    # -- references --------------------------------------------------------
    @cached_property
    def ref_product_map(self) -> DataFrame:
        return references.ref_product_map(self.raw.table("product_map"))

    @cached_property
    def ref_company_group(self) -> DataFrame:
        return references.ref_company_group(self.raw.table("company_groups"))

    # -- silver ------------------------------------------------------------
    @cached_property
    def silver_locality_sales(self) -> DataFrame:
        return conform.silver_locality_sales(
            self.batch_of("locality_sales"), self.ref_product_map, *self._years, self._max_rows
        )

    @cached_property
    def dim_locality(self) -> DataFrame:
        return dimensions.dim_locality(self.silver_locality_sales)

    @cached_property
    def locality_lookup(self) -> DataFrame:
        return dimensions.locality_lookup(self.dim_locality)

    @cached_property
    def silver_prices(self) -> DataFrame:
        typed = conform.silver_prices(
            self.batch_of("fuel_prices"),
            self.ref_product_map,
            self.locality_lookup,
            *self._years,
            self._max_rows,
            self.settings.broadcast_max_rows,
            self._price_rows,
        )
        if self.stage_store is None:
            return typed
        reads = ("fuel_prices", "locality_sales", "product_map")
        build = (
            self.raw.identity(reads),
            [(b.batch_id, str(b.loaded_at)) for b in (self.batch(n) for n in reads[:2])],
            self._years,
        )
        tag = hashlib.sha256(repr(build).encode()).hexdigest()[:16]
        return self.stage_store.publish_once(f"silver_prices-{tag}", typed)

    @cached_property
    def silver_seller_volumes(self) -> DataFrame:
        return conform.silver_seller_volumes(
            self.batch_of("seller_volumes"), self.ref_product_map, *self._years, self._max_rows
        )

    @cached_property
    def seller_volume_rejects(self) -> DataFrame:
        return conform.seller_volume_rejects(self.batch_of("seller_volumes"), *self._years)

    @cached_property
    def silver_outlets(self) -> DataFrame:
        return conform.silver_outlets(self.batch_of("outlet_registry"))

    @cached_property
    def locality_match_audit(self) -> DataFrame:
        codes = self.locality_lookup.select(
            F.col("name_clean").alias("clean_name"), "state", (F.col("codes") > 1).alias("ambiguous")
        )
        return locality_match_audit(self.silver_prices, codes)

    # -- dimensions --------------------------------------------------------
    def dim_calendar(self) -> DataFrame:
        return dimensions.dim_calendar(self.spark, *self._years)

    @cached_property
    def dim_state(self) -> DataFrame:
        return dimensions.dim_state(
            self.dim_locality, self.silver_prices, self.silver_seller_volumes
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.ref_product_map)

    @cached_property
    def dim_seller(self) -> DataFrame:
        from fuellake.operators.keys import fits

        checked = 0 if fits(self.ref_company_group, self.settings.broadcast_max_rows) else None
        return dimensions.dim_seller(self.silver_seller_volumes, self.ref_company_group, checked)

    @cached_property
    def dim_outlet(self) -> DataFrame:
        return dimensions.dim_outlet(self.silver_outlets)

    @cached_property
    def dim_brand(self) -> DataFrame:
        return dimensions.dim_brand(self.silver_outlets, self.silver_prices)

    # -- market ------------------------------------------------------------
    @cached_property
    def seller_volume(self) -> DataFrame:
        return market.seller_volume(self.silver_seller_volumes, self.dim_seller)

    @cached_property
    def market_totals(self) -> DataFrame:
        return market.market_totals(self.seller_volume)

    @cached_property
    def market_share(self) -> DataFrame:
        return market.market_share(self.seller_volume)

    @cached_property
    def market_concentration(self) -> DataFrame:
        s = self.settings
        return market.market_concentration(
            self.market_share, s.hhi_moderate, s.hhi_high, s.top_n_leaders
        )

    # -- prices ------------------------------------------------------------
    @cached_property
    def price_eligible(self) -> DataFrame:
        return prices.price_eligible(self.silver_prices)

    @cached_property
    def price_weekly(self) -> DataFrame:
        return prices.price_weekly(self.price_eligible, self._price_rows)

    @cached_property
    def price_weekly_approx(self) -> DataFrame:
        return prices.price_weekly_approx(self.price_eligible, n_rows=self._price_rows)

    @cached_property
    def price_locality_year(self) -> DataFrame:
        s = self.settings
        return prices.price_locality_year(
            self.price_weekly, self.price_eligible, s.min_outlets, s.min_weeks
        )

    @cached_property
    def price_state_month(self) -> DataFrame:
        return prices.price_state_month(self.price_eligible)

    @cached_property
    def price_outliers(self) -> DataFrame:
        return prices.price_outliers(self.price_eligible, self.settings.iqr_factor, self._price_rows)

    # -- marts -------------------------------------------------------------
    @cached_property
    def mart_state_month(self) -> DataFrame:
        return marts.mart_state_month(
            self.market_totals, self.price_state_month, self.market_concentration
        )

    @cached_property
    def mart_locality_year(self) -> DataFrame:
        return marts.mart_locality_year(
            self.silver_locality_sales, self.price_locality_year, self.dim_product
        )

    @cached_property
    def survey_coverage(self) -> DataFrame:
        return marts.survey_coverage(self.mart_locality_year)

    @cached_property
    def volume_reconciliation(self) -> DataFrame:
        s = self.settings
        return marts.volume_reconciliation(
            self.silver_seller_volumes,
            self.silver_locality_sales,
            s.full_year_months,
            s.tolerance_pct,
        )

    @cached_property
    def brand_network(self) -> DataFrame:
        return marts.brand_network(self.silver_outlets)

    def stage_counts(self) -> DataFrame:
        stages = {
            "raw_prices": self.batch_of("fuel_prices"),
            "raw_seller_volumes": self.batch_of("seller_volumes"),
            "silver_prices": self.silver_prices,
            "silver_locality_sales": self.silver_locality_sales,
            "silver_seller_volumes": self.silver_seller_volumes,
            "mart_state_month": self.mart_state_month,
            "mart_locality_year": self.mart_locality_year,
        }
        return marts.stage_counts(stages, self.batch_id, self.run_at)

    # -- reports -----------------------------------------------------------
    def top_sellers_month(self) -> DataFrame:
        return market.top_sellers_month(self.seller_volume, self.settings.top_k)

    def top_sellers_year(self) -> DataFrame:
        return market.top_sellers_year(self.seller_volume, self.settings.top_k)

    def group_share(self) -> DataFrame:
        groups = self.settings.company_groups
        if groups is None:
            chosen = self.ref_company_group.select("company_group").distinct()
        else:
            chosen = self.spark.createDataFrame([(g,) for g in groups], "company_group string")
        return market.group_share(self.seller_volume, chosen)

    def concentration_year(self) -> DataFrame:
        s = self.settings
        return market.concentration_year(self.seller_volume, s.hhi_moderate, s.hhi_high, s.top_n_leaders)

    def price_summary_year(self) -> DataFrame:
        return reports.price_summary_year(self.mart_state_month)

    def indicator_extremes(self, year: int, product: str) -> DataFrame:
        return reports.indicator_extremes(self.mart_state_month, year, product)

    def price_top_bottom(self, year: int, product: str) -> DataFrame:
        return reports.price_top_bottom(self.mart_state_month, year, product, self.settings.top_n_leaders)

    def market_series(self) -> DataFrame:
        return reports.market_series(self.mart_state_month)

    def price_correlations(self) -> DataFrame:
        return reports.price_correlations(self.mart_state_month)

    def reconciliation_report(self) -> DataFrame:
        return reports.reconciliation_report(self.volume_reconciliation)

    def coverage_rollup(self) -> DataFrame:
        return reports.coverage_rollup(self.survey_coverage)

    def comparable_localities(self) -> DataFrame:
        return reports.comparable_localities(self.mart_locality_year, self.dim_locality)

    def top_brands(self) -> DataFrame:
        return reports.top_brands(self.brand_network, self.settings.top_k)

    def price_quartile_report(self) -> DataFrame:
        return reports.price_quartile_report(self.price_locality_year)

    def seller_entry_exit(self) -> DataFrame:
        return market.seller_entry_exit(self.seller_volume)

    def brand_price_gap(self) -> DataFrame:
        return prices.brand_price_gap(self.silver_prices)

    def ethanol_parity(self) -> DataFrame:
        return prices.ethanol_parity(self.price_eligible, self.settings.ethanol_parity)

    def matched_price_index(self) -> DataFrame:
        return prices.matched_price_index(self.price_eligible)

    def group_concentration(self) -> DataFrame:
        dated = references.dated_company_groups(self.raw.table("company_groups"))
        return market.group_concentration(self.market_share, dated)

    def outlet_history(self) -> DataFrame:
        return outlets.outlet_history(resolve_columns(self.raw.table("outlet_registry"), "outlet_registry"))

    # -- gaps between sources and maps -------------------------------------
    def mapping_gaps(self) -> DataFrame:
        return gaps.mapping_gaps(
            self.silver_prices, self.silver_locality_sales, self.silver_seller_volumes, self.ref_company_group
        )

    def locality_match_candidates(self) -> DataFrame:
        return gaps.locality_match_candidates(self.locality_match_audit, self.dim_locality)

    def survey_registry_check(self) -> DataFrame:
        return gaps.survey_registry_check(self.silver_prices, self.silver_outlets)

    # -- quality -----------------------------------------------------------
    def price_rules(self) -> DataFrame:
        return quality.price_rules(self.silver_prices, self.price_outliers, self.run_at)

    def seller_volume_rules(self) -> DataFrame:
        return quality.seller_volume_rules(
            self.batch_of("seller_volumes"), self.silver_seller_volumes, self.run_at
        )

    def locality_sales_rules(self) -> DataFrame:
        return quality.locality_sales_rules(self.silver_locality_sales, self.run_at)

    def market_rules(self) -> DataFrame:
        return quality.market_rules(
            self.market_share,
            self.mart_locality_year,
            self.volume_reconciliation,
            self.run_at,
            self.settings.share_sum_tolerance,
        )

    def orphan_locality_rule(self) -> DataFrame:
        return quality.orphan_locality_rule(self.silver_prices, self.dim_locality, self.run_at)

    def rule_results(self) -> DataFrame:
        return (
            self.price_rules()
            .unionByName(self.seller_volume_rules())
            .unionByName(self.locality_sales_rules())
            .unionByName(self.market_rules())
            .unionByName(self.orphan_locality_rule())
        )

    def quality_summary(self) -> DataFrame:
        return quality.quality_summary(self.rule_results())

    def raw_profile_tables(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self.raw, name)
            for name in PROFILED_RAW_TABLES
            if getattr(self.raw, name) is not None
        }

    def column_profile(
        self, tables: dict[str, DataFrame] | None = None, counts: DataFrame | None = None
    ) -> DataFrame:
        return profile.column_profile(self.spark, tables or self.raw_profile_tables(), counts)

    def sampled_column_profile(self, tables: dict[str, DataFrame] | None = None) -> DataFrame:
        return profile.sampled_column_profile(
            self.spark, tables or self.raw_profile_tables(), self.settings.profile_sample_rows
        )

    def top_categories(
        self, tables: dict[str, DataFrame] | None = None, counts: DataFrame | None = None
    ) -> DataFrame:
        return profile.top_categories(
            self.spark, tables or self.raw_profile_tables(), self.settings.top_values, counts
        )

    def attribute_catalog(
        self,
        tables: dict[str, DataFrame] | None = None,
        counts: DataFrame | None = None,
        profiled: DataFrame | None = None,
    ) -> DataFrame:
        """The catalog of the tables; ``profiled`` is their column profile, if it is at hand."""
        tables = tables or self.raw_profile_tables()
        return profile.attribute_catalog(
            self.column_profile(tables, counts) if profiled is None else profiled,
            self.top_categories(tables, counts),
            self.raw.table("attribute_dictionary"),
        )
