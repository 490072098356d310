"""Loading landed files as batches: refusal, new columns, re-runs and batch choice."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from fuellake.plans.store import TableStore
from fuellake.sources import bronze
from fuellake.sources.tables import choose_batch

FILES = "path string, modification_time timestamp, length bigint, content binary"
EXPECTED = "input_name string, relative_path string, kind string, member_tokens array<string>"
T1 = dt.datetime(2025, 1, 3, 2, 0)
T2 = dt.datetime(2025, 1, 10, 2, 15)


def landed(spark, files):
    return spark.createDataFrame([(p, T1, len(c), bytearray(c)) for p, c in files.items()], FILES)


def zipped(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, data)
    return buf.getvalue()


def test_two_batches_new_column_and_rerun(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="bronze-", dir="/tmp"))
    first = {
        "v/vendas_gasolina.csv": "ANO;UF;CÓDIGO IBGE;MUNICÍPIO;VENDAS\n2023;SP;1000001;São X;10,5\n".encode(),
        "p/precos.zip": zipped("p/precos.csv", "Estado - Sigla;Valor de Venda\nSP;5,49\nRJ;\n".encode("latin-1")),
    }
    expected = spark.createDataFrame(
        [("vendas_gasolina", "v/vendas_gasolina.csv", "csv", []), ("precos_1", "p/precos.zip", "zip", ["precos"])],
        EXPECTED,
    )
    ledger = bronze.bronze_ingest(spark, expected, landed(spark, first), store, "b1", T1)
    assert {r["table_name"]: r["rows"] for r in ledger.collect()} == {"locality_sales": 1, "fuel_prices": 2}
    second = dict(first)
    second["v/vendas_gasolina.csv"] = "ANO;UF;CÓDIGO IBGE;MUNICÍPIO;VENDAS;GRANDE REGIÃO\n2024;RJ;1000002;Y;7;SUDESTE\n".encode()
    bronze.bronze_ingest(spark, expected, landed(spark, second), store, "b2", T2)
    bronze.bronze_ingest(spark, expected, landed(spark, second), store, "b2", T2)
    sales = store.read("locality_sales")
    assert "grande_regiao" in sales.columns
    assert {r["batch_id"]: r["n"] for r in sales.groupBy("batch_id").agg(F.count("*").alias("n")).collect()} == {
        "b1": 1,
        "b2": 1,
    }
    prices = store.read("fuel_prices").where("batch_id = 'b1'").orderBy("estado_sigla").collect()
    assert [(r["estado_sigla"], r["valor_de_venda"]) for r in prices] == [("RJ", None), ("SP", "5,49")]
    latest = choose_batch(sales, "locality_sales")
    assert latest.batch_id == "b2"
    with pytest.raises(ValueError):
        choose_batch(sales, "locality_sales", "b9")
    ledger_rows = store.read(bronze.LEDGER).count()
    assert ledger_rows == 4  # loading a batch again replaces its rows


def test_unverified_input_stops_the_load(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="bronze-", dir="/tmp"))
    expected = spark.createDataFrame([("vendas_x", "v/missing.csv", "csv", [])], EXPECTED)
    with pytest.raises(ValueError, match="not verified"):
        bronze.bronze_ingest(spark, expected, landed(spark, {"v/other.csv": b"A\n1\n"}), store, "b1", T1)
    assert not store.exists("locality_sales")


def one_input(spark, name, text):
    return spark.createDataFrame([(name, f"v/{name}.csv", "csv", [])], EXPECTED), landed(spark, {f"v/{name}.csv": text.encode()})


def test_renamed_columns_load_and_files_without_a_state_are_refused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    expected, files = one_input(spark, "precos_x", "Nome;UF;CNPJ;Produto;Valor de Venda\nA;SP;1;G;5,49\n")
    bronze.bronze_ingest(spark, expected, files, store, "b1", T1)
    row = store.read("fuel_prices").first()
    assert (row["nome"], row["estado_sigla"], row["cnpj_da_revenda"], row["valor_de_venda"]) == ("A", "SP", "1", "5,49")
    assert "uf" not in row.asDict()
    expected, files = one_input(spark, "vendas_x", "Ano;Vendas\n2024;7\n")
    with pytest.raises(ValueError, match="lack required columns: v/vendas_x.csv .state."):
        bronze.bronze_ingest(spark, expected, files, store, "b2", T2)
    assert not store.exists("locality_sales")
    assert store.parts(bronze.LEDGER) == ["b1"]


def test_a_header_without_rows_counts_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    expected, files = one_input(spark, "vendas_x", "Ano;UF;Vendas\n")
    ledger = bronze.bronze_ingest(spark, expected, files, store, "b1", T1).collect()
    assert [(r["table_name"], r["rows"]) for r in ledger] == [("locality_sales", 0)]
    assert store.read("locality_sales").count() == 0


def test_a_load_that_stopped_half_way_is_not_rebuilt_from(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    expected, files = one_input(spark, "vendas_x", "Ano;UF;Vendas\n2023;SP;1\n")
    bronze.bronze_ingest(spark, expected, files, store, "b1", T1)
    publish = store.publish_part

    def stops_before_the_ledger(name, *args):
        if name == bronze.LEDGER:
            raise RuntimeError("stopped")
        return publish(name, *args)

    monkeypatch.setattr(store, "publish_part", stops_before_the_ledger)
    with pytest.raises(RuntimeError):
        bronze.bronze_ingest(spark, expected, files, store, "b2", T2)
    monkeypatch.undo()
    tables = bronze.loaded_tables(store, ["locality_sales", "fuel_prices"])
    assert tables["fuel_prices"] is None
    assert choose_batch(tables["locality_sales"], "locality_sales").batch_id == "b1"
    bronze.bronze_ingest(spark, expected, files, store, "b2", T2)
    found = bronze.loaded_tables(store, ["locality_sales"])["locality_sales"]
    assert choose_batch(found, "locality_sales").batch_id == "b2" and found.count() == 2
