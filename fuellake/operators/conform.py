"""Typed ("Silver") tables: one per raw source, with every bad row flagged and kept.

Each builder takes the raw rows of one batch and returns typed columns plus
boolean quality flags. Rows are never dropped for being dirty; only rows
outside the analysed years leave (and, for seller volumes, go to a reject
output so that they can still be counted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.functions import (
    clean_text,
    digits_only,
    is_state_code,
    match_key,
    parse_date,
    parse_decimal,
    parse_month,
    parse_year,
    utc_date,
)
from fuellake.operators.keys import (
    flag_repeated,
    flag_repeated_and_survivor,
    hot_search_rows,
    key_hash,
    lookup_join,
    nulls_last,
)
from fuellake.operators.references import (
    LOCALITY_SALES_SOURCE,
    PRICE_SOURCE,
    SELLER_VOLUME_SOURCE,
    enrich_product,
)
from fuellake.sources.tables import ROW_FILE, ROW_INDEX

NOT_INFORMED = "NAO INFORMADA"
# Default product of an annual sales file whose row has no label, by file name.
SALES_FILE_PRODUCTS = (("gasolina", "GASOLINA C"), ("etanol", "ETANOL HIDRATADO"))


# What identifies a record of each typed table.
NATURAL_KEYS = {
    "silver_prices": ("tax_id", "label", "observed_on"),
    "silver_seller_volumes": ("month", "state", "label", "seller_key"),
    "silver_locality_sales": ("code", "product", "year"),
    "silver_outlets": ("tax_id", "state", "brand"),
}


def _identity(raw: DataFrame) -> list[str]:
    """The columns that tell where a raw row stands in its file, if it has them."""
    return [c for c in (ROW_FILE, ROW_INDEX) if c in raw.columns]


def _years(c, first_year: int, last_year: int):
    return F.year(c).between(first_year, last_year)


def week_start(day) -> F.Column:
    """Monday on or before the day."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def typed_prices(raw: DataFrame) -> DataFrame:
    """Price observations with parsed values, before the year filter."""
    return raw.select(
        parse_date("data_da_coleta").alias("observed_on"),
        clean_text("estado_sigla").alias("state"),
        F.col("municipio"),
        digits_only("cnpj_da_revenda").alias("tax_id"),
        clean_text("produto").alias("label"),
        parse_decimal("valor_de_venda").alias("price"),
        F.col("bandeira"),
        F.col("source_file"),
        *_identity(raw),
    )


def silver_prices(
    raw: DataFrame,
    products: DataFrame,
    locality_lookup: DataFrame,
    first_year: int,
    last_year: int,
    max_rows: int | None = None,
    lookup_rows: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Typed price observations of the analysed years.

    ``locality_lookup`` has one row per (name_clean, state) with the least
    locality ``code`` of that name. The observation key is (tax_id, label,
    observed_on); its survivor is the row of the least source file, then the
    least price with nulls last. A lookup of at most ``lookup_rows`` rows is broadcast.
    ``n_rows``, about the number of raw rows, decides how many tasks sort them.
    """
    typed = typed_prices(raw).where(_years(F.col("observed_on"), first_year, last_year))
    searched = typed_prices(hot_search_rows(raw)).where(_years(F.col("observed_on"), first_year, last_year))
    # Key and order hold every column, so rows that tie are copies. The lookups
    # follow, so that the rows are shuffled without what these add.
    flagged = flag_repeated_and_survivor(
        typed,
        NATURAL_KEYS["silver_prices"],
        [
            F.col("source_file"),
            *nulls_last(F.col("price")),
            F.col("state"),
            *nulls_last(F.col("municipio")),
            *nulls_last(F.col("bandeira")),
        ],
        ties_are_copies=True,
        searched=searched,
        n_rows=n_rows,
    )
    flagged = enrich_product(flagged, products, PRICE_SOURCE, max_rows=max_rows)
    lookup = locality_lookup.select(
        F.col("name_clean").alias("_l_name"),
        F.col("state").alias("_l_state"),
        F.col("code").alias("locality_code"),
    )
    same_place = (clean_text("municipio") == F.col("_l_name")) & (F.col("state") == F.col("_l_state"))
    flagged = lookup_join(flagged, lookup, same_place, "left", lookup_rows)
    return flagged.select(
        "state",
        "municipio",
        "locality_code",
        "tax_id",
        "label",
        "product",
        "is_main",
        "observed_on",
        F.year("observed_on").alias("year"),
        F.month("observed_on").alias("month"),
        week_start(F.col("observed_on")).alias("week_start"),
        F.weekofyear(week_start(F.col("observed_on"))).alias("week"),
        "price",
        "bandeira",
        "source_file",
        F.coalesce(F.col("price") > 0, F.lit(False)).alias("price_valid"),
        (F.length("tax_id") == 14).alias("tax_id_valid"),
        F.col("locality_code").isNotNull().alias("locality_matched"),
        "is_duplicate",
        "is_survivor",
    )


def typed_seller_volumes(raw: DataFrame) -> DataFrame:
    """Seller volume rows with the month parsed, before the year filter."""
    return raw.select(
        parse_month("periodo").alias("month"),
        clean_text("uf_destino").alias("state"),
        clean_text("produto").alias("label"),
        F.col("vendedor"),
        match_key("vendedor").alias("seller_key"),
        parse_decimal("qtd_produto_liquido").alias("volume"),
        *_identity(raw),
    )


def seller_volume_rejects(raw: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Rows kept out of the typed table: no readable month, or a month outside the years."""
    typed = typed_seller_volumes(raw).drop(ROW_FILE, ROW_INDEX)
    kept = F.coalesce(_years(F.col("month"), first_year, last_year), F.lit(False))
    return typed.where(~kept).withColumn(
        "reason",
        F.when(F.col("month").isNull(), F.lit("month_unreadable")).otherwise(
            F.lit("outside_years")
        ),
    )


def silver_seller_volumes(
    raw: DataFrame,
    products: DataFrame,
    first_year: int,
    last_year: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Typed monthly seller volumes of the analysed years, flagged, repeats kept."""
    typed = typed_seller_volumes(raw).where(_years(F.col("month"), first_year, last_year))
    typed = enrich_product(typed, products, SELLER_VOLUME_SOURCE, max_rows=max_rows)
    flagged = flag_repeated(typed, NATURAL_KEYS["silver_seller_volumes"])
    return flagged.select(
        "month",
        F.year("month").alias("year"),
        "state",
        is_state_code("state").alias("state_valid"),
        "label",
        "product",
        "reconciliation_group",
        "is_main",
        "vendedor",
        "seller_key",
        (F.col("seller_key") != "").alias("seller_present"),
        "volume",
        F.col("volume").isNotNull().alias("volume_present"),
        F.coalesce(F.col("volume") < 0, F.lit(False)).alias("negative"),
        "is_duplicate",
    )


def _sales_label():
    raw_label = F.col("produto")
    blank = raw_label.isNull() | (F.trim(raw_label) == "")
    by_file = F.lit(None).cast("string")
    for token, product in reversed(SALES_FILE_PRODUCTS):
        by_file = F.when(F.col("source_file").contains(token), F.lit(product)).otherwise(by_file)
    return F.when(blank & by_file.isNotNull(), by_file).otherwise(clean_text(raw_label))


def silver_locality_sales(
    raw: DataFrame,
    products: DataFrame,
    first_year: int,
    last_year: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Typed annual sales per locality and product of the analysed years, repeats kept.

    Both product files are one table; a row without a label takes the product
    of its file.
    """
    typed = raw.select(
        parse_year("ano").alias("year"),
        clean_text("uf").alias("state"),
        F.col("municipio"),
        F.col("grande_regiao"),
        F.regexp_replace(F.trim("codigo_ibge"), r"\.0$", "").alias("code"),
        _sales_label().alias("label"),
        parse_decimal("vendas").alias("volume"),
        F.col("source_file"),
        *_identity(raw),
    ).where(F.col("year").between(first_year, last_year))
    typed = enrich_product(typed, products, LOCALITY_SALES_SOURCE, max_rows=max_rows)
    flagged = flag_repeated(typed, NATURAL_KEYS["silver_locality_sales"])
    return flagged.select(
        "year",
        "state",
        "municipio",
        "grande_regiao",
        "code",
        F.coalesce(F.col("code").rlike(r"^[0-9]{7}$"), F.lit(False)).alias("code_valid"),
        "label",
        "product",
        "reconciliation_group",
        "is_main",
        "volume",
        F.coalesce(F.col("volume") >= 0, F.lit(False)).alias("volume_valid"),
        "source_file",
        "is_duplicate",
    )


def silver_outlets(raw: DataFrame) -> DataFrame:
    """Typed registry snapshot of one batch: no year filter, repeats kept."""
    typed = raw.select(
        utc_date("loaded_at").alias("snapshot_date"),
        digits_only("cnpj").alias("tax_id"),
        F.col("razaosocial"),
        clean_text("uf").alias("state"),
        F.col("municipio"),
        F.coalesce(F.col("bandeira"), F.lit(NOT_INFORMED)).alias("brand"),
        parse_date("datapublicacao").alias("published_on"),
        parse_date("datavinculacao").alias("linked_on"),
        *_identity(raw),
    )
    flagged = flag_repeated(typed, NATURAL_KEYS["silver_outlets"])
    return flagged.select(
        "snapshot_date",
        "tax_id",
        (F.length("tax_id") == 14).alias("tax_id_valid"),
        "razaosocial",
        "state",
        "municipio",
        "brand",
        "published_on",
        "linked_on",
        "is_duplicate",
    )


def key_counts(keyed: DataFrame, table_name: str) -> DataFrame:
    """One row per distinct ``key_hash`` of a typed table, with its number of rows."""
    return keyed.groupBy("key_hash").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "key_hash", "rows"
    )


def with_key_hash(typed: DataFrame, table_name: str) -> DataFrame:
    """A typed table with the hash of its natural key on every row."""
    return typed.withColumn("key_hash", key_hash(*NATURAL_KEYS[table_name]))


__all__ = [
    "NATURAL_KEYS",
    "NOT_INFORMED",
    "key_counts",
    "lookup_join",
    "seller_volume_rejects",
    "silver_locality_sales",
    "silver_outlets",
    "silver_prices",
    "silver_seller_volumes",
    "typed_seller_volumes",
    "week_start",
    "with_key_hash",
]
