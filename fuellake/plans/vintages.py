"""The market figures as each delivery gave them, and what the next one revised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.config import Settings
from fuellake.plans.model import FuelModel
from fuellake.plans.store import TableStore
from fuellake.sources.tables import Batch, RawTables

MARKET = ["month", "state", "product"]
FIGURES = ["net_volume", "positive_sellers", "hhi", "observations", "median"]


def loaded_batches(raw: RawTables) -> list[Batch]:
    """Batches of the price survey or the seller volumes by (load time, id), oldest first; one row each."""
    loads = reduce(
        DataFrame.union, [raw.table(n).select("batch_id", "loaded_at") for n in ("fuel_prices", "seller_volumes")]
    )
    found = loads.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at")).orderBy("loaded_at", "batch_id")
    return [Batch("", r["batch_id"], r["loaded_at"]) for r in found.collect()]


def market_vintages(
    spark: SparkSession,
    raw: RawTables,
    store: TableStore,
    settings: Settings | None = None,
    typed_prices: TableStore | None = None,
) -> DataFrame:
    """State-month market figures of every batch, with the change from the batch before.

    Each batch is built from its own rows alone and written as its own part, so
    no plan grows with the number of deliveries. ``typed_prices`` is the store of
    typed price tables that other models of the same files share.
    """
    batches = loaded_batches(raw)
    for order, batch in enumerate(batches):
        own = {n: batch for n in ("fuel_prices", "seller_volumes", "locality_sales")}
        mart = FuelModel(spark, raw, settings, typed_prices, own).mart_state_month
        figures = mart.select(*MARKET, *FIGURES).withColumns(
            {"batch_id": F.lit(batch.batch_id), "loaded_at": F.lit(batch.loaded_at), "batch_order": F.lit(order)}
        )
        store.publish_part("market_vintages", figures, "batch_id", batch.batch_id)
    if not batches:
        raise ValueError("no loaded batch")
    written = store.read("market_vintages", [b.batch_id for b in batches])
    before = written.select(
        (F.col("batch_order") + 1).alias("batch_order"),
        *MARKET,
        F.col("net_volume").alias("volume_before"),
        F.col("median").alias("median_before"),
    )
    return written.join(before, ["batch_order", *MARKET], "left").select(
        "batch_id",
        "loaded_at",
        *MARKET,
        *FIGURES,
        (F.col("net_volume") - F.col("volume_before")).cast("decimal(31,3)").alias("net_volume_change"),
        (F.col("median") - F.col("median_before")).cast("decimal(21,3)").alias("median_change"),
        (F.col("batch_order") == len(batches) - 1).alias("is_latest"),
    )
