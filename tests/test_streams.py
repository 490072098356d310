"""Price streams: a restart with the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from fuellake import queries as q
from fuellake.streaming import prices as streams


def test_file_stream_is_exactly_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    incoming = os.path.join(work, "incoming")
    rows = [("SP", "01/02/2023", "5,49", "GASOLINA COMUM")] * 3 + [("RJ", "31/02/2023", "x", None)]
    schema = "estado_sigla string, data_da_coleta string, valor_de_venda string, produto string"
    spark.createDataFrame(rows[:2], schema).write.parquet(os.path.join(incoming, "part1"))
    source = os.path.join(incoming, "*")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    read = lambda: streams.read_price_stream(spark, source, spark.createDataFrame([], schema).schema)
    streams.start_price_file_stream(read(), out, ckpt).awaitTermination()
    spark.createDataFrame(rows[2:], schema).write.parquet(os.path.join(incoming, "part2"))
    streams.start_price_file_stream(read(), out, ckpt).awaitTermination()
    streams.start_price_file_stream(read(), out, ckpt).awaitTermination()
    got = streams.read_ingested(spark, out)
    assert sorted(tuple(r[:4]) for r in got.collect()) == sorted(rows)
    assert got.select("ingest_batch").distinct().count() == 2


def test_state_stream_counts_late_rows_into_their_month(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    schema = "estado_sigla string, data_da_coleta string, valor_de_venda string, produto string"
    first = [(" sp", "01/02/2023", "5,49", "gasolina"), ("SP", "03/02/2023", "0", "GASOLINA")]
    late = [("SP", "28/02/2023", "1.005,50", "GASOLINA"), ("SP", "2023-02-01", "5,00", "GASOLINA")]
    spark.createDataFrame(first, schema).write.parquet(os.path.join(work, "in", "a"))
    source, out, ckpt = os.path.join(work, "in", "*"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    read = lambda: streams.read_price_stream(spark, source, spark.createDataFrame([], schema).schema)
    streams.start_state_price_stream(read(), out, ckpt).awaitTermination()
    spark.createDataFrame(late, schema).write.parquet(os.path.join(work, "in", "b"))
    streams.start_state_price_stream(read(), out, ckpt).awaitTermination()
    row = spark.read.parquet(out).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["state"], r["label"], r["rows"], r["priced"]) == ("SP", "GASOLINA", 3, 2)
    assert float(r["max_price"]) == 1005.5 and float(r["min_price"]) == 5.49


def test_a_replaced_table_is_read_from_the_start(spark, tiny, tmp_path):
    table = spark.read.parquet(f"{tiny}/fuel_prices.parquet")
    path = f"{tmp_path}/fuel_prices.parquet"
    table.limit(5).write.parquet(path)
    assert q.price_file_stream(spark, str(tmp_path)).count() == 5
    table.limit(3).write.mode("append").parquet(path)
    assert q.price_file_stream(spark, str(tmp_path)).count() == 8
    table.limit(2).write.mode("overwrite").parquet(path)
    assert q.price_file_stream(spark, str(tmp_path)).count() == 2
    assert q.state_price_stream(spark, str(tmp_path)).selectExpr("coalesce(sum(rows), 0) AS n").first()["n"] <= 2
