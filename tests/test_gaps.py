"""Gaps between sources and hand-kept maps, header aliases and file periods, on rows built here."""

from __future__ import annotations

import datetime as dt
import io
from decimal import Decimal

from fuellake.operators import gaps
from fuellake.sources import headers


def test_mapping_gaps_count_rows_and_volume(spark):
    prices = spark.createDataFrame([("X", "UNMAPPED"), ("", "UNMAPPED"), ("G", "GAS"), ("G", "GAS")], "label string, product string")
    sales = spark.createDataFrame([("Y", "UNMAPPED", None)], "label string, product string, volume decimal(20,3)")
    volumes = spark.createDataFrame(
        [("G", "GAS", "A", True, Decimal(5)), ("Q", "UNMAPPED", "B", True, Decimal(-2)), ("G", "GAS", "B", True, None), ("G", "GAS", "", False, Decimal(9))],
        "label string, product string, seller_key string, seller_present boolean, volume decimal(20,3)",
    )
    companies = spark.createDataFrame([("A",)], "seller_key string")
    got = {tuple(r) for r in gaps.mapping_gaps(prices, sales, volumes, companies).collect()}
    assert got == {
        ("PRODUCT", "PRECOS", "X", 1, 25.0, None),
        ("PRODUCT", "PRECOS", "", 1, 25.0, None),
        ("PRODUCT", "VENDAS_MUNICIPAIS", "Y", 1, 100.0, None),
        ("PRODUCT", "LOGISTICA", "Q", 1, 25.0, Decimal("-2.000")),
        ("SELLER", "LOGISTICA", "B", 2, 50.0, Decimal("-2.000")),
    }


def test_nearest_locality_of_the_state(spark):
    audit = spark.createDataFrame(
        [("SP", "CAMPINA", False, 2), ("SP", "CAMPINA", False, 3), ("SP", "SANTOS", True, 9), ("SP", "", False, 1), ("XX", "ANY", False, 1)],
        "state string, clean_name string, matched boolean, observations long",
    )
    places = spark.createDataFrame(
        [("SP", "2", "CAMPINAS"), ("SP", "1", "CAMPINO"), ("SP", "0", "SANTOS"), ("MG", "9", "CAMPINA")],
        "state string, code string, name_clean string",
    )
    got = {tuple(r) for r in gaps.locality_match_candidates(audit, places).collect()}
    assert got == {("SP", "CAMPINA", 5, "1", "CAMPINO", 1), ("XX", "ANY", 1, None, None, None)}


def test_pairs_of_names_are_compared_without_sorting_them(spark):
    audit = spark.createDataFrame(
        [("SP", f"PLACE {i:03}X", i, False) for i in range(30)],
        "state string, clean_name string, observations long, matched boolean",
    )
    places = spark.createDataFrame(
        [("SP", str(100 + i), f"PLACE {i:03}") for i in range(40)], "state string, code string, name_clean string"
    )
    found = gaps.locality_match_candidates(audit, places)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {
        ("SP", f"PLACE {i:03}X", i, str(100 + i), f"PLACE {i:03}", 1) for i in range(30)
    }


def test_stations_of_survey_and_registry(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 5)]
    prices = spark.createDataFrame(
        [("1", True, day[0], "OLD"), ("1", True, day[1], "b "), ("1", True, day[1], "a"), ("1", True, day[2], " "),
         ("2", True, day[0], "Shéll"), ("3", True, day[0], None), ("4", True, day[0], "X"), ("9", False, day[0], "X")],
        "tax_id string, tax_id_valid boolean, observed_on date, bandeira string",
    )
    outlets = spark.createDataFrame(
        [("1", True, "A"), ("1", True, "a"), ("1", True, "C"), ("2", True, "OTHER"), ("3", True, "Z"), ("5", True, "NAO INFORMADA")],
        "tax_id string, tax_id_valid boolean, brand string",
    )
    got = {tuple(r) for r in gaps.survey_registry_check(prices, outlets).collect()}
    assert got == {
        ("1", 4, day[2], "A", 2, "SAME_BRAND"),
        ("2", 1, day[0], "SHELL", 1, "OTHER_BRAND"),
        ("3", 1, day[0], None, 1, "BRAND_UNKNOWN"),
        ("4", 1, day[0], "X", 0, "SURVEY_ONLY"),
        ("5", 0, None, None, 0, "REGISTRY_ONLY"),
    }


def test_first_accepted_name_wins_and_a_missing_state_refuses_the_file(spark):
    names = spark.createDataFrame(
        [("a", None, 1, "UF", "uf"), ("a", None, 2, "UF Destino", "uf_destino"), ("b", "m", 1, "Ano", "ano")],
        "path string, member_path string, position int, raw_name string, name string",
    )
    aliases = headers.column_aliases(names)
    got = {(r["path"], r["target"]): tuple(r)[3:] for r in aliases.collect()}
    assert len(got) == 2 * len(headers.ACCEPTED_NAMES)
    assert got["a", "state"] == ("uf_destino", 2, "UF Destino", False)
    assert got["b", "state"] == (None, None, None, True)
    assert got["b", "period"] == ("ano", 1, "Ano", False)
    assert [tuple(r) for r in headers.refused_files(aliases).collect()] == [("b", "m", ["state"])]
