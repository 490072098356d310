"""Published tables belong to the batch that a rebuild asks for."""

from __future__ import annotations

from pyspark.sql import functions as F

from fuellake.config import Settings
from fuellake.plans import pipelines
from fuellake.plans.model import FuelModel
from fuellake.plans.store import TableStore
from fuellake.sources.tables import RawTables


def test_rebuild_follows_the_batch(spark, tiny, tmp_path):
    store, raw = TableStore(spark, str(tmp_path)), RawTables.from_folder(spark, tiny)
    times = raw.fuel_prices.groupBy("batch_id").agg(F.max("loaded_at").alias("t")).orderBy("t").collect()
    old, new = times[0]["batch_id"], times[-1]["batch_id"]
    pipelines.silver_build(FuelModel(spark, raw, Settings(batch_id=old)), store)
    first = store.read("silver_prices").count()
    latest = FuelModel(spark, raw, Settings(batch_id=new))
    pipelines.gold_rebuild(latest, store)
    second = store.read("silver_prices").count()
    assert first < second
    fresh = FuelModel(spark, raw, Settings(batch_id=new))
    assert second == fresh.silver_prices.count()
    assert pipelines._is_built(fresh, store, "gold")
    assert not pipelines._is_built(FuelModel(spark, raw, Settings(batch_id=old)), store, "silver")
