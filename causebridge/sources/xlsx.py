"""Parse an XLSX file's first worksheet as text. This is the only ingestion step run in Python."""

import posixpath
import re
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import cache
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Escape sequence for characters that XML cannot represent, such as _x000D_ for a carriage return.
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
# Spreadsheet numbers are doubles, and this is the largest base-10 exponent of a double.
_MAX_EXPONENT = 308


class MissingHeaders(ValueError):
    """Raised when row 1 of the worksheet is missing required headers."""


def read_rows(content: bytes, headers: Sequence[str]) -> list[tuple]:
    """Return ``(row number, *values)`` for each data row with a value under any of ``headers``.

    Rows are read eagerly, so a corrupt file never produces partial results. The format limits
    a worksheet to about a million rows.
    """
    with ZipFile(BytesIO(content)) as archive:
        worksheet, shared_strings = _find_first_worksheet(archive)
        rows = _iter_rows(archive, worksheet)
        row_number, cells = next(rows, (1, {}))
        column_by_header: dict[str | None, int] = {}
        for column in sorted(cells) if row_number == 1 else ():
            column_by_header.setdefault(
                _cell_text(cells[column], shared_strings), column
            )
        columns = [column_by_header.get(header) for header in headers]
        data_rows = [
            (row_number, *values)
            for row_number, cells in rows
            if any(
                values := [
                    _cell_text(cells.get(column), shared_strings) for column in columns
                ]
            )
        ]
    if missing_headers := [
        header for header in headers if header not in column_by_header
    ]:
        raise MissingHeaders(", ".join(missing_headers))
    return data_rows


def _find_first_worksheet(archive: ZipFile) -> tuple[str, list[str]]:
    """Return the first worksheet's path (in tab order, not archive order) and the shared strings."""
    workbook = {rel_type: part for rel_type, part in _links(archive, "").values()}[
        "officeDocument"
    ]
    relationships = _links(archive, workbook)
    sheets = [
        relationships[value]
        for sheet in fromstring(archive.read(workbook)).iterfind("{*}sheets/{*}sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    shared_strings = [
        _rich_text(element)
        for rel_type, part in relationships.values()
        if rel_type == "sharedStrings"
        for element in _iter_elements(archive, part, "}si")
    ]
    return [part for rel_type, part in sheets if rel_type == "worksheet"][
        0
    ], shared_strings


def _links(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of a package part to its type and target path."""
    directory, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in fromstring(
            archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        )
    }


def _iter_elements(archive: ZipFile, part: str, tag_suffix: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _iter_rows(
    archive: ZipFile, worksheet: str
) -> Iterator[tuple[int, dict[int, Element]]]:
    """Yield each row's number and its cells keyed by column number.

    A row or cell without an address is placed directly after the previous one.
    """
    row_number = 0
    get_column_number = cache(_column_number)
    for row in _iter_elements(archive, worksheet, "}row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row:
            address = cell.get("r")
            column = (
                get_column_number(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            cells[column] = cell
        yield row_number, cells


def _column_number(letters: str) -> int:
    return sum(
        (int(letter, 36) - 9) * 26**power for power, letter in enumerate(letters[::-1])
    )


def _cell_text(cell: Element | None, shared_strings: list[str]) -> str | None:
    for child in () if cell is None else cell:
        if child.tag.endswith("}is"):
            return _rich_text(child) or None
        if child.tag.endswith("}v") and child.text:
            match cell.get("t", "n"):
                case "s":
                    return shared_strings[int(child.text)] or None
                case "b":
                    return "true" if child.text.strip() in ("1", "true") else "false"
                case "n":
                    return _format_number(child.text)
                case _:
                    return _unescape(child.text)
    return None


def _format_number(raw_value: str) -> str:
    number = Decimal(raw_value)
    is_integer = (
        number.is_finite()
        and number.adjusted() <= _MAX_EXPONENT
        and number == int(number)
    )
    return str(int(number)) if is_integer else raw_value


def _rich_text(element: Element) -> str:
    """Concatenate the runs of a rich text string, ignoring phonetic guides."""
    return "".join(
        _rich_text(child) if child.tag.endswith("}r") else _unescape(child.text or "")
        for child in element
        if child.tag.endswith(("}t", "}r"))
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
