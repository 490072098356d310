"""Which column of a landed CSV header supplies each field that the typed tables need."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted column names of each field, the preferred one first.
ACCEPTED_NAMES = {
    "state": ("estado_sigla", "uf_destino", "uf"),
    "locality": ("municipio",),
    "tax_id": ("cnpj_da_revenda", "cnpj"),
    "product": ("produto",),
    "brand": ("bandeira",),
    "period": ("data_da_coleta", "periodo", "ano"),
    "amount": ("valor_de_venda", "qtd_produto_liquido", "vendas"),
}
REQUIRED = ("state",)
# The column that holds each field in the raw tables.
TABLE_COLUMNS = {
    "fuel_prices": {
        "state": "estado_sigla", "tax_id": "cnpj_da_revenda", "period": "data_da_coleta", "amount": "valor_de_venda",
    },
    "seller_volumes": {"state": "uf_destino", "period": "periodo", "amount": "qtd_produto_liquido"},
    "locality_sales": {"state": "uf", "period": "ano", "amount": "vendas"},
    "outlet_registry": {"state": "uf", "tax_id": "cnpj"},
}


def column_aliases(
    names: DataFrame,
    accepted: Mapping[str, Sequence[str]] = ACCEPTED_NAMES,
    required: Sequence[str] = REQUIRED,
) -> DataFrame:
    """One row per header and field: the column that supplies it, or nulls.

    ``names`` has one row per header field (``path``, ``member_path``,
    ``position``, ``raw_name``, ``name``). The first accepted name that the header
    has wins, wherever it stands.
    """

    def supplier(target: str):
        order = F.array_position(F.array(*map(F.lit, accepted[target])), F.col("name"))
        return F.min(F.when(order > 0, F.struct(order.alias("order"), "position", "name", "raw_name")))

    found = names.groupBy("path", "member_path").agg(
        F.array(*[F.struct(F.lit(t).alias("target"), supplier(t).alias("column")) for t in accepted]).alias("targets")
    )
    return found.select("path", "member_path", F.explode("targets").alias("t")).select(
        "path",
        "member_path",
        "t.target",
        "t.column.name",
        "t.column.position",
        "t.column.raw_name",
        (F.col("t.column").isNull() & F.col("t.target").isin(list(required))).alias("missing_required"),
    )


def refused_files(aliases: DataFrame) -> DataFrame:
    """Files and members that lack a required field, with the fields they lack."""
    return (
        aliases.where("missing_required")
        .groupBy("path", "member_path")
        .agg(F.sort_array(F.collect_list("target")).alias("missing"))
    )


def table_columns(
    table_name: str, header: Sequence[str], accepted: Mapping[str, Sequence[str]] = ACCEPTED_NAMES
) -> list[str]:
    """The raw table's name for each column of a file's header.

    A field that the file supplies only under another accepted name gets the
    table's own name; all other columns keep theirs.
    """
    names = list(header)
    for target, own in TABLE_COLUMNS.get(table_name, {}).items():
        supplier = next((n for n in accepted[target] if n in names), None)
        if own not in names and supplier is not None:
            names[names.index(supplier)] = own
    return names
