"""Text cleaning and parsing of delivered values, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fuellake.functions import (
    clean_text,
    digits_only,
    match_key,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_month,
    round_ratio,
)


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_clean_text_folds_accents_and_keeps_inner_spaces(spark):
    assert one_column(spark, [" São  João ", None, "ação"], clean_text) == ["SAO  JOAO", "", "ACAO"]


def test_match_key_unifies_company_spellings(spark):
    got = one_column(spark, ["Açaí Energia S.A.", "ACAI  ENERGIA S/A", "  ", None], match_key)
    assert got == ["ACAI ENERGIA S A", "ACAI ENERGIA S A", "", ""]


def test_parse_decimal_reads_brazilian_and_plain_forms(spark):
    got = one_column(
        spark,
        ["1.234,56", "-5,5", "5.49", "5,499", "1.250.000,500", "", "  ", None, "abc", "R$ 5,49", "-", "5.4995"],
        parse_decimal,
    )
    assert got == [
        Decimal("1234.560"),
        Decimal("-5.500"),
        Decimal("5.490"),
        Decimal("5.499"),
        Decimal("1250000.500"),
        None,
        None,
        None,
        None,
        None,
        None,
        Decimal("5.500"),
    ]


def test_parse_date_accepts_two_exact_forms_only(spark):
    got = one_column(spark, ["03/01/2023", "2023-01-03", "3/1/2023", "31/02/2023", None, " 03/01/2023"], parse_date)
    assert got == [dt.date(2023, 1, 3), dt.date(2023, 1, 3), None, None, None, None]


def test_parse_month_needs_year_slash_month(spark):
    got = one_column(spark, ["2023/12", "2023-12", "12/2023", "2023/13", None], parse_month)
    assert got == [dt.date(2023, 12, 1), None, None, None, None]


def test_parse_flag(spark):
    assert one_column(spark, [" Sim ", "1", "yes", None, "S", "nao"], parse_flag) == [True, True, False, None, True, False]


def test_digits_only(spark):
    assert one_column(spark, ["00.000.000/0001-00", "123", None], digits_only) == ["00000000000100", "123", ""]


def test_round_ratio_rounds_exact_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"), Decimal("1")), (Decimal("-1.005"), Decimal("1")), (Decimal("2"), Decimal("3")), (Decimal("1"), Decimal("0"))],
        "n decimal(20,3), d decimal(20,3)",
    )
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 0.67, None]
