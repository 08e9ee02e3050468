"""Read the cell text of one XLSX worksheet. Runs inside the workbook scan's tasks."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser

# Errors that unzipping and parsing a corrupt, encrypted or non-XLSX file can raise.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_SUPPORTED_COMPRESSIONS = {zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED}
_MAX_ROWS = 1_048_576
_CHUNK_BYTES = 1 << 16
# Each escape encodes one UTF-16 code unit, so a character may need two (a surrogate pair).
_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


def read_sheet(
    content: bytes, sheet_name: str
) -> Iterator[tuple[int, dict[int, str]]] | None:
    """Return row numbers with non-empty cells by column number; `None` if the sheet is missing."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    if {entry.compress_type for entry in archive.infolist()} - _SUPPORTED_COMPRESSIONS:
        raise ValueError("the archive uses a compression that XLSX does not allow")
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    parts = _read_relationships(archive, workbook_path)
    sheets = {
        sheet.get("name"): {_local_name(key): value for key, value in sheet.items()}[
            "id"
        ]
        for sheet in _iter_children(archive, workbook_path, "*/{*}sheets")
    }
    if not sheets:
        raise ValueError("the archive holds no workbook")
    if sheet_name not in sheets:
        return None
    strings_path = parts.get("sharedStrings")
    shared_strings = (
        [
            _parse_string_item(item)
            for item in _iter_children(archive, strings_path, "*")
        ]
        if strings_path
        else []
    )
    return _parse_rows(
        _iter_children(archive, parts[sheets[sheet_name]], "*/{*}sheetData"),
        shared_strings,
    )


def _parse_rows(
    rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    row_number = 0
    column_number = cache(_column_number)
    for row in rows:
        previous = row_number
        row_number = int(row.get("r", row_number + 1))
        if not previous < row_number <= _MAX_ROWS:
            raise ValueError(f"row {row_number} cannot follow row {previous}")
        cells = {}
        column = 0
        value_tag = row.tag.removesuffix("row") + "v"
        for cell in row:
            cell_ref = cell.get("r")
            column = (
                column_number(cell_ref.rstrip("0123456789")) if cell_ref else column + 1
            )
            if text := _cell_text(cell, value_tag, shared_strings):
                cells[column] = text
        if cells:
            yield row_number, cells


def _cell_text(cell: Element, value_tag: str, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_parse_string_item, cell))
    value = cell.findtext(value_tag)
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        if int(value) < 0:
            raise IndexError(f"there is no shared string {value}")
        return shared_strings[int(value)]
    return _ESCAPE_PATTERN.sub(_unescape, value) if cell_type == "str" else value


def _parse_string_item(item: Element) -> str:
    """Extract plain or rich text from a string item, ignoring phonetic guides."""
    text = ""
    for child in item:
        tag = _local_name(child.tag)
        if tag == "t":
            text += _ESCAPE_PATTERN.sub(_unescape, child.text or "")
        elif tag == "r":
            text += _parse_string_item(child)
    return text


def _unescape(escapes: re.Match) -> str:
    return bytes.fromhex(re.sub("[_x]", "", escapes[0])).decode("utf-16-be", "replace")


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Map the relationship ids and types of `part` to target paths that exist in the archive."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    members = set(archive.namelist())
    targets = {}
    for rel in _iter_children(archive, rels_path, "*") if rels_path in members else ():
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        if target in members:
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
    return targets


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of one element of an XML part, freeing them chunk by chunk."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                # The last child may be only partially parsed.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
