"""Cast cell text to the typed export schema and quarantine the rows that cannot be cast.

Every function accepts rows whose sixteen fields use either column names or sheet headers.
Other columns, such as `row_id`, are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions import cells
from portledger.schema import (
    AMOUNT_FIELDS,
    EXPORT_FIELDS,
    NUMERIC_FIELDS,
    SHEET_HEADERS,
    WHOLE_FIELDS,
    require_columns,
)
from portledger.session import run_concurrently
from portledger.sinks.tables import replace_table

# Matches a row's pipe-terminated numeric cells when all are empty or short plain numbers.
_PLAIN_NUMERIC_ROW_PATTERN = (
    rf"^(?:[0-9]{{0,9}}+\|){{{len(WHOLE_FIELDS)}}}"
    rf"(?:(?:[0-9]{{1,11}}+(?:\.[0-9]*+)?+)?+\|){{{len(AMOUNT_FIELDS)}}}\z"
)


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return typed rows whose numeric cells are all valid or missing; placeholders become null."""
    typed_columns = {name: _cast_field(name) for name in EXPORT_FIELDS}
    return (
        _normalize_columns(df).filter(~_has_invalid_cell()).withColumns(typed_columns)
    )


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return invalid rows as text, with each bad cell's column, text and reason in `problems`."""
    return (
        _normalize_columns(df)
        .filter(_has_invalid_cell())
        .withColumn("problems", _validation_errors())
    )


def find_invalid_cells(df: DataFrame) -> DataFrame:
    """Return one row per cell that cannot be cast, with `column_name`, `cell_text` and `reason`."""
    rejected_df = get_rejected_rows(df).drop(*EXPORT_FIELDS)
    return rejected_df.select("*", F.inline("problems")).drop("problems")


def conform_export(df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows to `output_dir/lines` and rejected rows to `output_dir/quarantine`."""
    valid_df = get_valid_rows(df)
    rejected_df = get_rejected_rows(df)
    lines, _ = run_concurrently(
        df.sparkSession,
        lambda: replace_table(valid_df, f"{output_dir}/lines"),
        lambda: replace_table(rejected_df, f"{output_dir}/quarantine"),
    )
    return lines


def _normalize_columns(df: DataFrame) -> DataFrame:
    renamed_df = df.withColumnsRenamed(
        {header: name for name, header in SHEET_HEADERS.items()}
    )
    dtypes = dict(require_columns(renamed_df, EXPORT_FIELDS).dtypes)
    non_string_fields = [name for name in EXPORT_FIELDS if dtypes[name] != "string"]
    return renamed_df.withColumns(
        {name: F.col(name).cast("string") for name in non_string_fields}
    )


def _cast_field(name: str) -> Column:
    cell = F.col(name)
    if name in NUMERIC_FIELDS:
        return _parse_number(cell, whole=name in WHOLE_FIELDS)
    if name == "partida":
        return F.coalesce(
            cells.to_integer(cell).cast("string"), cells.null_if_missing(cell)
        )
    return cells.null_if_missing(cell)


def _parse_number(cell: Column, whole: bool) -> Column:
    return cells.to_integer(cell).try_cast("int") if whole else cells.to_amount(cell)


def _has_invalid_cell() -> Column:
    """Flag invalid rows. A regex fast path accepts most rows; the rest are checked per cell."""
    row_text = F.concat_ws(
        "|", *(F.coalesce(name, F.lit("")) for name in NUMERIC_FIELDS), F.lit("")
    )
    return ~row_text.rlike(_PLAIN_NUMERIC_ROW_PATTERN) & (
        F.size(_validation_errors()) > 0
    )


def _validation_errors() -> Column:
    def validate(names: Sequence[str], whole: bool) -> Column:
        def validate_cell(name: Column, cell: Column) -> Column:
            reason = _rejection_reason(cell, whole).alias("reason")
            return F.struct(name.alias("column_name"), cell.alias("cell_text"), reason)

        return F.zip_with(F.lit(list(names)), F.array(*names), validate_cell)

    results = F.concat(
        validate(WHOLE_FIELDS, whole=True), validate(AMOUNT_FIELDS, whole=False)
    )
    return F.filter(results, lambda result: result["reason"].isNotNull())


def _rejection_reason(cell: Column, whole: bool) -> Column:
    is_valid = (
        cells.null_if_missing(cell).isNull() | _parse_number(cell, whole).isNotNull()
    )
    reason = F.when(is_valid, None).when(~cells.is_number(cell), "not_a_number")
    if whole:
        reason = reason.when(~cells.is_integer(cell), "not_whole")
    return reason.otherwise("out_of_range")
