"""End-to-end jobs: typed-table build, model rebuild, quality run, full refresh, audit listings.

Each stage writes its tables and the next stage reads them back, so every
stage starts from files: plans stay short and a lost executor recomputes at
most one stage. Writes replace whole tables; raw loads replace only their
own batch partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.config import Settings
from fuellake.operators.profile import value_counts
from fuellake.operators.quality import quality_summary
from fuellake.plans.model import FuelModel
from fuellake.plans.store import TableStore
from fuellake.sources import bronze, landing
from fuellake.sources.tables import SOURCE_TABLES, RawTables

SILVER_TABLES = (
    "ref_product_map",
    "ref_company_group",
    "silver_locality_sales",
    "silver_prices",
    "silver_seller_volumes",
    "seller_volume_rejects",
    "silver_outlets",
    "locality_match_audit",
)

GOLD_TABLES = (
    "dim_locality",
    "dim_state",
    "dim_product",
    "dim_seller",
    "dim_outlet",
    "dim_brand",
    "seller_volume",
    "market_totals",
    "market_share",
    "market_concentration",
    "price_eligible",
    "price_weekly",
    "price_locality_year",
    "price_state_month",
    "price_outliers",
    "mart_state_month",
    "mart_locality_year",
    "survey_coverage",
    "volume_reconciliation",
    "brand_network",
)


def _written(store: TableStore, names: list[str]) -> DataFrame:
    """Row count of each written table, one aggregate per table."""
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _build_of(model: FuelModel) -> str:
    """What a build depends on: the batch of each source and the settings."""
    batches = sorted((name, b.batch_id, str(b.loaded_at)) for name, b in model.batches.items())
    return repr((batches, model.settings))


def _note_build(store: TableStore, stage: str, build: str) -> None:
    store.publish(f"{stage}_complete", store.spark.createDataFrame([(build,)], "build string"))


def _is_built(model: FuelModel, store: TableStore, stage: str) -> bool:
    """Has the stage been written to its end, from the same batches and settings?"""
    noted = f"{stage}_complete"
    return store.exists(noted) and store.read(noted).first()["build"] == _build_of(model)


def silver_build(model: FuelModel, store: TableStore) -> DataFrame:
    """Write the references, the four typed tables, the rejects and the locality match audit.

    Each table is read back before the next uses it. A record of the batches and
    settings, written last, lets later stages tell whether the tables are theirs.
    """
    _note_build(store, "silver", "")
    for name in SILVER_TABLES:
        store.publish(name, getattr(model, name))
        model.use_published(store, [name])
    _note_build(store, "silver", _build_of(model))
    return _written(store, list(SILVER_TABLES))


def gold_rebuild(model: FuelModel, store: TableStore) -> DataFrame:
    """Rebuild dimensions, facts, marts and stage counts from the written typed tables.

    Each table is written and read back before the next uses it, in
    dependency order, so no plan spans more than one stage.
    """
    if not _is_built(model, store, "silver"):
        silver_build(model, store)
    _note_build(store, "gold", "")
    model.use_published(store, list(SILVER_TABLES))
    for name in GOLD_TABLES:
        store.publish(name, getattr(model, name))
        model.use_published(store, [name])
    store.publish("dim_calendar", model.dim_calendar())
    store.publish("stage_counts", model.stage_counts())
    _note_build(store, "gold", _build_of(model))
    return _written(store, ["dim_calendar", *GOLD_TABLES, "stage_counts"])


def published_tables(store: TableStore, names: list[str]) -> dict[str, DataFrame]:
    return {n: store.read(n) for n in names if store.exists(n)}


def quality_run(model: FuelModel, store: TableStore) -> DataFrame:
    """Write rule results, their summary, profiles of the published tables and the catalog.

    Returns the summary by status.
    """
    if not _is_built(model, store, "gold"):
        gold_rebuild(model, store)
    model.use_published(store, list(SILVER_TABLES) + list(GOLD_TABLES))
    results = store.publish("quality_rule_results", model.rule_results())
    store.publish("quality_summary", quality_summary(results))
    tables = published_tables(store, list(SILVER_TABLES) + list(GOLD_TABLES))
    zone = model.spark.conf.get("spark.sql.session.timeZone")
    counts = store.publish("value_counts_of_build", value_counts(tables, zone))
    profiled = store.publish("column_profile", model.column_profile(tables, counts))
    store.publish("attribute_catalog", model.attribute_catalog(tables, counts, profiled))
    return store.read("quality_summary")


def analysis_run(model: FuelModel, store: TableStore, year: int, product: str) -> DataFrame:
    """Write the result of every published analysis as a table for readers; rows per analysis.

    ``year`` and ``product`` are those of the one-year comparisons of states. What
    several analyses read is written first, so it is computed once.
    """
    for name in ("seller_volume", "mart_state_month", "mart_locality_year", "volume_reconciliation", "brand_network"):
        setattr(model, name, store.publish(f"analysed_{name}", getattr(model, name)))
    results = {
        "top_sellers_month": model.top_sellers_month,
        "top_sellers_year": model.top_sellers_year,
        "group_share": model.group_share,
        "concentration_year": model.concentration_year,
        "price_summary_year": model.price_summary_year,
        "indicator_extremes": lambda: model.indicator_extremes(year, product),
        "price_top_bottom": lambda: model.price_top_bottom(year, product),
        "market_series": model.market_series,
        "price_correlations": model.price_correlations,
        "reconciliation_report": model.reconciliation_report,
        "coverage_rollup": model.coverage_rollup,
        "comparable_localities": model.comparable_localities,
        "top_brands": model.top_brands,
    }
    for name, analysis in results.items():
        store.publish(name, analysis())
    return _written(store, [*results]).withColumnRenamed("table_name", "analysis")


def lake_refresh(
    spark: SparkSession,
    raw: RawTables,
    store: TableStore,
    batch_id: str,
    loaded_at: datetime,
    settings: Settings | None = None,
) -> DataFrame:
    """Verify landed files, load the verified ones as a batch, then rebuild and check the model.

    The mapping tables come from ``raw``; the four sources come from the raw
    tables the load has just written. Returns the quality summary.
    """
    expected, files = raw.table("expected_inputs"), raw.table("landing_files")
    manifest = store.publish("landing_manifest", landing.landing_manifest(expected, files))
    verified = [r["input_name"] for r in manifest.where(F.col("status") == landing.VERIFIED).collect()]
    bronze.bronze_ingest(spark, expected, files, store, batch_id, loaded_at, verified)
    loaded = RawTables(
        **bronze.loaded_tables(store, SOURCE_TABLES),
        product_map=raw.product_map,
        company_groups=raw.company_groups,
        attribute_dictionary=raw.attribute_dictionary,
        landing_files=files,
        expected_inputs=expected,
    )
    chosen = (settings or Settings()).with_(batch_id=batch_id)
    rebuilt = FuelModel(spark, loaded, chosen)
    silver_build(rebuilt, store)
    gold_rebuild(rebuilt, store)
    return quality_run(rebuilt, store)


def audit_reports(model: FuelModel, store: TableStore | None = None) -> DataFrame:
    """Audit listings of one rebuild as lines: loads, batches, stage counts, failed rules, catalog gaps.

    Each line names its report, an ordering position, the item and a detail.
    """
    batches = model.batches
    batch_lines = model.spark.createDataFrame(
        [(b.table_name, b.batch_id, b.loaded_at) for b in batches.values()],
        "table_name string, batch_id string, loaded_at timestamp",
    ).select(
        F.lit("batches").alias("report"),
        F.col("table_name").alias("item"),
        F.concat_ws(" ", "batch_id", F.col("loaded_at").cast("string")).alias("detail"),
    )
    stages = model.stage_counts().select(
        F.lit("stage_counts").alias("report"),
        F.col("stage").alias("item"),
        F.col("rows").cast("string").alias("detail"),
    )
    rules = model.rule_results().where(F.col("status") != "APROVADA").select(
        F.lit("rules_not_passed").alias("report"),
        F.col("rule_id").alias("item"),
        F.concat_ws(" ", "status", F.col("affected").cast("string"), F.col("affected_pct").cast("string")).alias(
            "detail"
        ),
    )
    catalog = model.attribute_catalog().where(F.col("description").startswith("Field of ")).select(
        F.lit("catalog_undocumented").alias("report"),
        F.concat_ws(".", "table_name", "column_name").alias("item"),
        F.col("data_type").alias("detail"),
    )
    lines = batch_lines.unionByName(stages).unionByName(rules).unionByName(catalog)
    ledger = model.raw.load_ledger
    if ledger is not None:
        loads = ledger.distinct().select(
            F.lit("load_ledger").alias("report"),
            F.concat_ws(" ", "batch_id", "table_name", "source_file").alias("item"),
            F.concat_ws(" ", F.col("row_count").cast("string"), F.col("loaded_at").cast("string")).alias("detail"),
        )
        lines = lines.unionByName(loads)
    return lines.orderBy("report", "item")
