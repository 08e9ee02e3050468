"""Build small synthetic tables as DataFrames or as a directory of Parquet files."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from portledger.schema import AMOUNT_FIELDS, EXPORT_FIELDS, WHOLE_FIELDS

_TYPES = {
    **dict.fromkeys(EXPORT_FIELDS, pa.string()),
    **dict.fromkeys(WHOLE_FIELDS, pa.int32()),
    **dict.fromkeys(AMOUNT_FIELDS, pa.decimal128(18, 6)),
}
_LINES = pa.schema({"row_id": pa.int64(), **_TYPES, "received_at": pa.timestamp("us")})
_RATE = pa.decimal128(6, 4)

SCHEMAS = {
    "customs_lines": _LINES,
    "customs_secondary": _LINES,
    "customs_updates": _LINES.insert(1, pa.field("export_no", pa.int32())),
    "customs_text_rows": pa.schema(
        {"row_id": pa.int64(), **dict.fromkeys(_TYPES, pa.string())}
    ),
    "customs_workbooks": pa.schema(
        {"workbook_id": pa.int64(), "file_name": pa.string(), "file_bytes": pa.binary()}
    ).append(_LINES.field("received_at")),
    "tax_rates": pa.schema(
        {
            "mercado": pa.string(),
            "hs4": pa.string(),
            "duty": _RATE,
            "excise": _RATE,
            "vat": _RATE,
        }
    ),
    "market_profiles": pa.schema(
        {"mercado": pa.string(), "cagr_pct": pa.decimal128(5, 2), "perfil": pa.string()}
    ),
    "competitor_brands": pa.schema(
        {
            "brand_id": pa.int64(),
            "marca": pa.string(),
            "precio_usd": pa.decimal128(8, 2),
            "abv": pa.decimal128(4, 1),
            "formulacion": pa.string(),
            "empaque": pa.string(),
        }
    ),
    "keyword_rules": pa.schema(
        {"rule_id": pa.int64(), "terms": pa.list_(pa.string()), "etiqueta": pa.string()}
    ),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Omitted fields default to null, except `row_id` (1-based) and `received_at` (a fixed timestamp).
    """
    schema = SCHEMAS[table_name]
    decimal_fields = {field.name for field in schema if pa.types.is_decimal(field.type)}

    def normalize_row(row_id: int, row: Mapping) -> dict:
        decimal_values = {
            key: Decimal(str(row[key]))
            for key in decimal_fields
            if row.get(key) is not None
        }
        return {
            "row_id": row_id,
            "received_at": datetime(2024, 1, 1),
            **row,
            **decimal_values,
        }

    return pa.Table.from_pylist(
        [normalize_row(n, row) for n, row in enumerate(rows, 1)], schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "customs_lines"
) -> DataFrame:
    """Create a DataFrame from `rows` with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to `data_dir` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
