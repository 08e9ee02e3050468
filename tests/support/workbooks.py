"""Build synthetic XLSX files from the minimal set of required XML parts."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from xml.sax.saxutils import escape

from portledger.schema import DATA_SHEET, SHEET_HEADERS

HEADERS = list(SHEET_HEADERS.values())

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """The attributes and content of a cell as XML, such as `t="e"><v>#REF!</v>`."""


def sheet(rows: Mapping[int, Sequence] | Iterable[Sequence]) -> str:
    """Serialize rows to XML, numbered from 1 unless keyed by row number. `None` omits a cell."""
    numbered_rows = rows.items() if isinstance(rows, Mapping) else enumerate(rows, 1)
    return "".join(
        f'<row r="{row_no}">{_cells_xml(row_no, row)}</row>'
        for row_no, row in numbered_rows
    )


def make_export_row(**fields: object) -> list:
    """Return the field values in `HEADERS` order."""
    return [fields.get(name) for name in SHEET_HEADERS]


def make_export(*lines: Mapping) -> bytes:
    """Build a valid XLSX export containing the given customs lines."""
    return workbook(
        {DATA_SHEET: sheet([HEADERS, *(make_export_row(**line) for line in lines)])}
    )


def workbook(sheets: Mapping[str, str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX archive with worksheet files numbered in reverse sheet order."""
    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - n}.xml" for n, name in enumerate(sheets)
    }
    entries = "".join(
        f'<sheet name="{name}" r:id="id{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = [("worksheet", target) for target in sheet_paths.values()]
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{entries}</sheets></workbook>'
        ),
    }
    for name, rows_xml in sheets.items():
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/{sheet_paths[name]}"] = sheet_xml
    if shared_strings:
        items = "".join(f"<si>{item}</si>" for item in shared_strings)
        parts["xl/strings.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{items}</sst>'
        relationships.append(("sharedStrings", "/xl/strings.xml"))
    parts["xl/_rels/workbook.xml.rels"] = _relationships_xml(relationships)
    return make_zip(parts)


def make_zip(parts: Mapping[str, str]) -> bytes:
    """Build a byte-for-byte reproducible ZIP archive from `parts`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, text in parts.items():
            zip_file.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="id{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'


def _cells_xml(row_no: int, row: Sequence) -> str:
    return "".join(
        f'<c r="{_column_letters(index)}{row_no}" {_cell_content_xml(value)}</c>'
        for index, value in enumerate(row)
        if value is not None
    )


def _cell_content_xml(value: object) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    return f"><v>{value}</v>"


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
