"""Hand-kept mapping tables: conformed products and seller classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.functions import clean_text, match_key, parse_date, parse_flag
from fuellake.operators.keys import lookup_join, nulls_last

UNMAPPED = "UNMAPPED"
UNCLASSIFIED = "NAO CLASSIFICADO"

# Mapping sources, one per raw table that carries a product label.
PRICE_SOURCE = "PRECOS"
LOCALITY_SALES_SOURCE = "VENDAS_MUNICIPAIS"
SELLER_VOLUME_SOURCE = "LOGISTICA"


def _least_row(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the one whose ``fields`` are least as text in turn, nulls last."""
    order = [x for f in fields for x in nulls_last(F.col(f))]
    pick = F.min(F.struct(*order, *[F.col(f).alias(f"v_{f}") for f in fields]))
    return df.groupBy(*keys).agg(pick.alias("_p")).select(
        *keys, *[F.col(f"_p.v_{f}").alias(f) for f in fields]
    )


def ref_product_map(product_map: DataFrame) -> DataFrame:
    """One row per (source, label) of the product mapping, both cleaned.

    Among rows that clean to the same pair, the one whose attributes are
    least (in column order, nulls last) wins; ``is_main`` reads the
    main-product flag text.
    """
    fields = [
        "produto_analitico",
        "familia",
        "grupo_reconciliacao",
        "compatibilidade_analitica",
        "usar_analise_principal",
        "observacao",
    ]
    keyed = product_map.select(
        clean_text("fonte").alias("source"),
        clean_text("produto_origem").alias("label"),
        *fields,
    )
    return _least_row(keyed, ["source", "label"], fields).select(
        "source",
        "label",
        F.col("produto_analitico").alias("product"),
        F.col("familia").alias("family"),
        F.col("grupo_reconciliacao").alias("reconciliation_group"),
        F.col("compatibilidade_analitica").alias("compatibility"),
        parse_flag("usar_analise_principal").alias("is_main"),
        F.col("observacao").alias("note"),
    )


def ref_company_group(company_groups: DataFrame) -> DataFrame:
    """One row per seller match key of the seller classification; blank keys dropped.

    Validity dates are parsed and kept as attributes only.
    """
    fields = [
        "empresa_canonica",
        "grupo_economico",
        "fonte_classificacao",
        "vigencia_inicio",
        "vigencia_fim",
        "observacao",
    ]
    keyed = company_groups.select(match_key("vendedor_chave").alias("seller_key"), *fields)
    keyed = keyed.where(F.col("seller_key") != "")
    return _least_row(keyed, ["seller_key"], fields).select(
        "seller_key",
        F.col("empresa_canonica").alias("company"),
        F.col("grupo_economico").alias("company_group"),
        F.col("fonte_classificacao").alias("classification_source"),
        parse_date("vigencia_inicio").alias("valid_from"),
        parse_date("vigencia_fim").alias("valid_to"),
        F.col("observacao").alias("note"),
    )


def dated_company_groups(company_groups: DataFrame) -> DataFrame:
    """Every row of the seller classification with its match key, group and validity dates."""
    return company_groups.select(
        match_key("vendedor_chave").alias("seller_key"),
        F.col("grupo_economico").alias("company_group"),
        parse_date("vigencia_inicio").alias("valid_from"),
        parse_date("vigencia_fim").alias("valid_to"),
    ).where(F.col("seller_key") != "")


def enrich_product(
    df: DataFrame,
    products: DataFrame,
    source: str,
    label_col: str = "label",
    max_rows: int | None = None,
) -> DataFrame:
    """Attach product, family, reconciliation group and main flag for one source's labels.

    A label missing from the mapping keeps its row, with 'UNMAPPED' in the
    attributes and the main flag false. The mapping is unique per label, so
    the row count never changes.
    """
    lookup = products.where(F.col("source") == source).select(
        F.col("label").alias("_m_label"),
        F.col("product").alias("_m_product"),
        F.col("family").alias("_m_family"),
        F.col("reconciliation_group").alias("_m_group"),
        F.col("is_main").alias("_m_main"),
    )
    joined = lookup_join(df, lookup, df[label_col] == lookup["_m_label"], "left", max_rows)
    mapped = F.col("_m_product").isNotNull()
    return (
        joined.withColumn("product", F.coalesce("_m_product", F.lit(UNMAPPED)))
        .withColumn("family", F.when(mapped, F.col("_m_family")).otherwise(F.lit(UNMAPPED)))
        .withColumn(
            "reconciliation_group", F.when(mapped, F.col("_m_group")).otherwise(F.lit(UNMAPPED))
        )
        .withColumn("is_main", F.when(mapped, F.col("_m_main")).otherwise(F.lit(False)))
        .drop("_m_label", "_m_product", "_m_family", "_m_group", "_m_main")
    )
