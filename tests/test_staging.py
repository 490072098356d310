"""The typed price table is written once for all jobs over the same files, and changes no result."""

from __future__ import annotations

from collections import defaultdict

from fuellake import queries as q
from fuellake.operators.prices import price_locality_year
from fuellake.plans.store import TableStore


def test_staged_model_gives_the_rows_of_the_lazy_model(spark, tiny):
    lazy = q.model(spark, tiny)
    staged = q.staged_model(spark, tiny)
    for name in ("price_locality_year", "price_state_month", "price_outliers"):
        a = getattr(lazy, name)
        b = getattr(staged, name)
        # Columns read back from Parquet all report nullable; names and types stay.
        assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_second_job_writes_no_new_typed_table(spark, tiny):
    first = q.staged_model(spark, tiny).silver_prices
    second = q.staged_model(spark, tiny).silver_prices
    assert first.inputFiles() and sorted(first.inputFiles()) == sorted(second.inputFiles())


def test_replaced_input_or_another_batch_gets_its_own_typed_table(spark, tiny, tmp_path):
    for name in ("fuel_prices", "locality_sales", "product_map"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = q.staged_model(spark, str(tmp_path)).silver_prices
    rows = before.count()
    spark.read.parquet(f"{tiny}/fuel_prices.parquet").write.mode("append").parquet(f"{tmp_path}/fuel_prices.parquet")
    assert q.staged_model(spark, str(tmp_path)).silver_prices.count() == 2 * rows
    assert before.count() == rows


def test_a_table_that_was_not_written_to_its_end_is_not_reused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    spark.range(3).write.parquet(f"{tmp_path}/t/stopped")
    (tmp_path / "t" / "stopped" / "_SUCCESS").unlink()
    assert store.publish_once("t", spark.range(5)).count() == 5
    assert store.publish_once("t", spark.range(9)).count() == 5


def test_annual_prices_take_the_weekly_figures_once(spark, tiny, tmp_path):
    m = q.staged_model(spark, tiny)
    m.price_weekly.write.parquet(f"{tmp_path}/weekly")
    weekly = spark.read.parquet(f"{tmp_path}/weekly")
    annual = price_locality_year(weekly, m.price_eligible)
    # One scan of the weekly figures, one of the observations.
    assert annual._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2

    def lower_median(values):
        return sorted(values)[(len(values) + 1) // 2 - 1]

    weeks, peers = defaultdict(list), defaultdict(list)
    for r in weekly.collect():
        weeks[r["locality_code"], r["state"], r["product"], r["year"]].append(r["median"])
    for key, medians in weeks.items():
        peers[key[1:]].append(lower_median(medians))
    found = {tuple(r[:4]): (r["median"], r["benchmark"]) for r in annual.collect()}
    assert found == {k: (lower_median(v), lower_median(peers[k[1:]])) for k, v in weeks.items()}


def test_hot_keys_are_searched_before_dates_are_parsed(spark, tiny):
    plan = q.model(spark, tiny).silver_prices._jdf.queryExecution().executedPlan().toString()
    searches = [line for line in plan.splitlines() if "+- Filter" in line and "pmod(xxhash64" in line]
    assert searches and all(line.index("pmod(xxhash64") < line.index("RLIKE") for line in searches)
