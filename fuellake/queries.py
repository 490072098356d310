"""Named jobs over a folder of lake tables: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet table per raw source (``fuel_prices``,
``seller_volumes``, ``locality_sales``, ``outlet_registry``), the hand-kept
mappings (``product_map``, ``company_groups``, ``attribute_dictionary``), the
landed files (``landing_files``, ``expected_inputs``) and the ``load_ledger``.
Every job rebuilds what it needs from those tables with the default settings:
the latest batch of each source and the years 2022-2024.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.config import Settings
from fuellake.operators import conform, deliveries
from fuellake.plans import pipelines, vintages
from fuellake.plans.counts import stored_value_counts
from fuellake.plans.model import FuelModel
from fuellake.plans.store import TableStore, configured_shared_folder, default_lake_root, file_status
from fuellake.sources import bronze, headers
from fuellake.sources.tables import SOURCE_TABLES, RawTables
from fuellake.streaming import prices as price_streams

# Year and product of the one-year state comparisons (highest and lowest
# states, dearest and cheapest states): the last analysed year and hydrous
# ethanol, the product whose state prices the published analysis compares.
REPORT_YEAR = 2024
REPORT_PRODUCT = "ETHANOL_HYD"


def model(spark: SparkSession, folder: str, settings: Settings | None = None) -> FuelModel:
    """The lazily composed model of the latest batch of the tables in ``folder``."""
    return FuelModel(spark, RawTables.from_folder(spark, folder), settings)


def typed_store(spark: SparkSession, folder: str) -> TableStore:
    """Where models of the tables in ``folder`` share their typed price tables."""
    return TableStore(spark, f"{default_lake_root(spark, folder)}/typed")


def staged_model(spark: SparkSession, folder: str, settings: Settings | None = None) -> FuelModel:
    """A model that reads the typed price table from files, written by the first job that needs it.

    Used by jobs whose plan reads the typed prices through several branches
    (counts, quantiles, fences, marts): the raw survey is then parsed,
    mapped and de-duplicated once per delivery instead of once per branch and job.
    Without a configured shared folder there is nowhere safe to write, so
    the model stays lazy and gives the same rows.
    """
    if not configured_shared_folder(spark):
        return model(spark, folder, settings)
    return FuelModel(spark, RawTables.from_folder(spark, folder), settings, typed_store(spark, folder))


# -- references and typed tables ------------------------------------------------
def ref_product_map(spark: SparkSession, folder: str) -> DataFrame:
    """Product mapping cleaned to one row per (source, label)."""
    return model(spark, folder).ref_product_map


def ref_company_group(spark: SparkSession, folder: str) -> DataFrame:
    """Seller classification cleaned to one row per seller match key."""
    return model(spark, folder).ref_company_group


def store(spark: SparkSession, folder: str) -> TableStore:
    """The table store for builds from ``folder``, in the cluster's shared folder."""
    return TableStore(spark, default_lake_root(spark, folder))


def silver_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, mapped and flagged price observations, written as the typed price table."""
    return store(spark, folder).publish("silver_prices", model(spark, folder).silver_prices)


def silver_seller_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed monthly seller volumes, written with their rejects kept aside."""
    m = model(spark, folder)
    tables = store(spark, folder)
    tables.publish("silver_seller_volume_rejects", m.seller_volume_rejects)
    return tables.publish("silver_seller_volumes", m.silver_seller_volumes)


def silver_locality_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed annual locality sales of both product files, written."""
    return store(spark, folder).publish(
        "silver_locality_sales", model(spark, folder).silver_locality_sales
    )


def silver_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed station registry snapshot, written."""
    return store(spark, folder).publish("silver_outlets", model(spark, folder).silver_outlets)


def natural_key_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Hash and number of rows of every natural key; the typed tables are written with the hash on each row.

    Equal keys have equal hashes in every table, batch and rebuild, so a record can
    be followed through all of them.
    """
    m, tables, counts = staged_model(spark, folder), store(spark, folder), []
    for name in conform.NATURAL_KEYS:
        keyed = tables.publish(f"keyed_{name}", conform.with_key_hash(getattr(m, name), name))
        counts.append(conform.key_counts(keyed, name))
    return reduce(DataFrame.unionByName, counts)


def locality_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How raw locality names of the price survey matched the locality dimension."""
    return model(spark, folder).locality_match_audit


# -- dimensions -----------------------------------------------------------------
def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the analysed years with calendar attributes."""
    return model(spark, folder).dim_calendar()


def dim_locality(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid locality code and state."""
    return model(spark, folder).dim_locality


def dim_state(spark: SparkSession, folder: str) -> DataFrame:
    """Two-letter states seen in any source, with their region."""
    return model(spark, folder).dim_state


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed products with family, group, uses and main flag."""
    return model(spark, folder).dim_product


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seller match key with months active and classification."""
    return model(spark, folder).dim_seller


def dim_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid station tax id."""
    return model(spark, folder).dim_outlet


def dim_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Every retail brand of the registry and the price survey."""
    return model(spark, folder).dim_brand


# -- market ---------------------------------------------------------------------
def seller_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Net monthly volume per market and seller."""
    return model(spark, folder).seller_volume


def market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net and positive volume per market."""
    return model(spark, folder).market_totals


def market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share and rank of each positive seller in its market."""
    return model(spark, folder).market_share


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """HHI, top-three share, leader and band of each market."""
    return model(spark, folder).market_concentration


# -- prices ---------------------------------------------------------------------
def price_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Observations fit for price statistics."""
    return model(spark, folder).price_eligible


def price_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly exact price statistics per locality and product."""
    return staged_model(spark, folder).price_weekly


def price_weekly_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly median and deciles from a bounded-error sketch."""
    return model(spark, folder).price_weekly_approx


def price_locality_year(spark: SparkSession, folder: str) -> DataFrame:
    """Annual price per locality with sufficiency and relative index."""
    return staged_model(spark, folder).price_locality_year


def price_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price statistics per state and main product."""
    return staged_model(spark, folder).price_state_month


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible observations flagged against interquartile fences."""
    return staged_model(spark, folder).price_outliers


# -- marts ----------------------------------------------------------------------
def mart_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, price and concentration per market side by side."""
    return staged_model(spark, folder).mart_state_month


def mart_locality_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales beside annual prices per locality, product and year."""
    return staged_model(spark, folder).mart_locality_year


def survey_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Price-survey coverage per state, year and main product."""
    return staged_model(spark, folder).survey_coverage


def volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Seller volumes reconciled with locality sales per state, year and group."""
    return model(spark, folder).volume_reconciliation


def brand_network(spark: SparkSession, folder: str) -> DataFrame:
    """Stations per registry snapshot, state and brand."""
    return model(spark, folder).brand_network


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the rebuild's stages."""
    return staged_model(spark, folder).stage_counts()


# -- reports --------------------------------------------------------------------
def top_sellers_month(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten companies per market and month."""
    return model(spark, folder).top_sellers_month()


def top_sellers_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten companies per state, product and year."""
    return model(spark, folder).top_sellers_year()


def group_share(spark: SparkSession, folder: str) -> DataFrame:
    """Annual volume and share of the classified company groups."""
    return model(spark, folder).group_share()


def concentration_year(spark: SparkSession, folder: str) -> DataFrame:
    """Annual concentration from annual company volumes."""
    return model(spark, folder).concentration_year()


def price_summary_year(spark: SparkSession, folder: str) -> DataFrame:
    """Annual price summary per state and main product."""
    return staged_model(spark, folder).price_summary_year()


def indicator_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest states by price indicators for the report year and product."""
    return staged_model(spark, folder).indicator_extremes(REPORT_YEAR, REPORT_PRODUCT)


def price_top_bottom(spark: SparkSession, folder: str) -> DataFrame:
    """Three dearest and three cheapest states for the report year and product."""
    return staged_model(spark, folder).price_top_bottom(REPORT_YEAR, REPORT_PRODUCT)


def market_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly market series per product and state."""
    return staged_model(spark, folder).market_series()


def price_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of median price with volume and concentration."""
    return staged_model(spark, folder).price_correlations()


def reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded reconciliation, largest differences first."""
    return model(spark, folder).reconciliation_report()


def coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """National survey coverage per year and main product."""
    return staged_model(spark, folder).coverage_rollup()


def comparable_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Publishable localities, dearest first."""
    return staged_model(spark, folder).comparable_localities()


def top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten brands per registry snapshot and state."""
    return model(spark, folder).top_brands()


def price_quartile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of locality annual medians per state, product and year."""
    return staged_model(spark, folder).price_quartile_report()


def seller_entry_exit(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers entering or leaving each state and product market."""
    return model(spark, folder).seller_entry_exit()


def brand_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Unbranded against branded median price per state, month and main product."""
    return staged_model(spark, folder).brand_price_gap()


def ethanol_parity(spark: SparkSession, folder: str) -> DataFrame:
    """How often ethanol was cheaper to drive on than gasoline, per state and month."""
    return staged_model(spark, folder).ethanol_parity()


def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price index per state and main product that a changing survey sample doesn't move."""
    return staged_model(spark, folder).matched_price_index()


def group_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly market concentration by economic group beside that by seller."""
    return model(spark, folder).group_concentration()


def outlet_history(spark: SparkSession, folder: str) -> DataFrame:
    """Brands, arrivals and departures of every station over all registry deliveries."""
    return model(spark, folder).outlet_history()


# -- quality --------------------------------------------------------------------
def price_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The six price quality rules."""
    return staged_model(spark, folder).price_rules()


def seller_volume_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The seven seller-volume quality rules."""
    return model(spark, folder).seller_volume_rules()


def locality_sales_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The four locality-sales quality rules."""
    return model(spark, folder).locality_sales_rules()


def market_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Share, locality-mart and reconciliation rules."""
    return staged_model(spark, folder).market_rules()


def orphan_locality_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows whose locality code is missing from the locality dimension."""
    return model(spark, folder).orphan_locality_rule()


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All rule results summarised by status."""
    return staged_model(spark, folder).quality_summary()


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the raw tables."""
    return model(spark, folder).column_profile()


def sampled_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quick profile of the raw tables from a bounded, repeatable sample of each."""
    return model(spark, folder).sampled_column_profile()


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent values of each text or boolean column."""
    return model(spark, folder).top_categories()


def attribute_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles joined to the data dictionary with defaults.

    Values are counted once for both profiles, and only in deliveries that no
    earlier run has counted.
    """
    m = model(spark, folder)
    tables = m.raw_profile_tables()
    return m.attribute_catalog(tables, stored_value_counts(store(spark, folder), tables))


def batch_select(spark: SparkSession, folder: str) -> DataFrame:
    """The latest batch of each raw source table, with its load time and size."""
    raw = RawTables.from_folder(spark, folder)
    names = ("fuel_prices", "seller_volumes", "locality_sales", "outlet_registry")
    return bronze.batch_select({n: raw.table(n) for n in names})


# -- deliveries -------------------------------------------------------------------
def market_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """State-month market figures of every loaded batch, and what each delivery revised."""
    shared = typed_store(spark, folder)
    return vintages.market_vintages(
        spark, RawTables.from_folder(spark, folder), store(spark, folder), typed_prices=shared
    )


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept, added and removed per source file by the latest delivery; the changed rows are written."""
    raw, tables = RawTables.from_folder(spark, folder), store(spark, folder)
    counts = []
    for name in SOURCE_TABLES:
        compared = tables.publish(f"compared_{name}", deliveries.compared_rows(raw.table(name)))
        tables.publish(f"changed_{name}", deliveries.changed_rows(compared), ["change"])
        counts.append(deliveries.delivery_changes(compared, name))
    return reduce(DataFrame.unionByName, counts)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every load in the ledger against the raw rows present, and the batch to rebuild from.

    The chosen batch's ledger rows are written as the load dimension. A raw table
    in which that batch has no rows is logged as an error.
    """
    raw, tables = RawTables.from_folder(spark, folder), store(spark, folder)
    ledger = raw.table("load_ledger")
    audit = tables.publish("load_audit", deliveries.load_audit(ledger, {n: raw.table(n) for n in SOURCE_TABLES}))
    chosen = deliveries.logged_batch(ledger)
    tables.publish("dim_load", ledger.where(F.col("batch_id") == F.lit(chosen)).distinct())
    lacking = deliveries.tables_without_rows(audit)
    if lacking:
        logging.getLogger(__name__).error("batch %s has no rows in %s", chosen, ", ".join(lacking))
    return audit


def mapping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Product labels and sellers that the hand-kept maps don't cover."""
    return staged_model(spark, folder).mapping_gaps()


def locality_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest locality name for each surveyed name that matched none."""
    return staged_model(spark, folder).locality_match_candidates()


def survey_registry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stations of the survey against the registry, and whether their brands agree."""
    return staged_model(spark, folder).survey_registry_check()


# -- streams ----------------------------------------------------------------------
def _stream_folder(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The price table's path, and where a stream over it keeps its progress and output.

    New files are read by the stream where it stopped. Once a file that it has read
    is gone or replaced, its output no longer stands for the table, so it starts
    anew in a folder of its own.
    """
    source = f"{folder.rstrip('/')}/fuel_prices.parquet"
    known = TableStore(spark, f"{default_lake_root(spark, folder)}/streams")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    present = files.select("path", "length", "modificationTime")
    run = uuid.uuid4().hex
    if known.exists(name):
        read = known.read(name)
        if read.join(present, present.columns, "left_anti").isEmpty():
            run = read.first()["run"]
    known.publish(name, present.withColumn("run", F.lit(run)))
    return source, f"{known.root}/{name}-{run}"


def price_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the price table as a file stream, exactly once, and return what was written."""
    source, base = _stream_folder(spark, folder, "price_file_stream")
    schema = spark.read.parquet(source).schema
    query = price_streams.start_price_file_stream(
        price_streams.read_price_stream(spark, source, schema), f"{base}/output", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return price_streams.read_ingested(spark, f"{base}/output")


def state_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running price counts per state, month and label kept in checkpointed stream state."""
    source, base = _stream_folder(spark, folder, "state_price_stream")
    schema = spark.read.parquet(source).schema
    query = price_streams.start_state_price_stream(
        price_streams.read_price_stream(spark, source, schema), f"{base}/output", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/output")


# -- end-to-end jobs ------------------------------------------------------------
def _pipeline_store(spark: SparkSession, folder: str, name: str) -> TableStore:
    return TableStore(spark, f"{default_lake_root(spark, folder)}/{name}")


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed tables, references and match audit of the latest batch; rows per table."""
    return pipelines.silver_build(model(spark, folder), _pipeline_store(spark, folder, "model"))


def gold_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every dimension, fact and mart from the typed tables; rows per table."""
    return pipelines.gold_rebuild(model(spark, folder), _pipeline_store(spark, folder, "model"))


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run and write every quality rule, profile and the catalog; returns the summary."""
    return pipelines.quality_run(model(spark, folder), _pipeline_store(spark, folder, "model"))


def analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write every market, price, coverage and network analysis as a table; rows per analysis."""
    tables = _pipeline_store(spark, folder, "analyses")
    return pipelines.analysis_run(staged_model(spark, folder), tables, REPORT_YEAR, REPORT_PRODUCT)


def audit_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Audit listings of the latest rebuild: loads, batches, stage counts, failed rules, catalog gaps."""
    return pipelines.audit_reports(staged_model(spark, folder))
