"""Test data builders, pure-Python reference implementations and assertion helpers."""

import io
import math
import string
import zipfile
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from causebridge import schema
from causebridge.queries.inputs import TABLES
from causebridge.sources import files

HEADERS = list(schema.SHEET_HEADERS)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Exclude four control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def record(registro_id=1, glosa_causa="Influenza", **overrides) -> dict:
    defaults = {
        "formulario_id": 1,
        "establecimiento": 1,
        "fecha": date(2022, 3, 2),
        "total": 1,
        "recibido_en": utc_datetime(2022, 3, 3),
    }
    return (
        {"registro_id": registro_id, "glosa_causa": glosa_causa} | defaults | overrides
    )


def correction(correccion_id, day, accion, registro_id, **overrides) -> dict:
    change = {
        "correccion_id": correccion_id,
        "corregido_en": utc_datetime(2023, 1, day),
    }
    return change | {"accion": accion} | record(registro_id, **overrides)


def entry(orden, label, code, group="GROUP", total=False, residual=False) -> dict:
    values = (orden, label, code, group, group, total, residual)
    return dict(zip(schema.DICTIONARY_SCHEMA.names, values))


def edit(edicion_id, editado_en, accion, *entry_args, **entry_kwargs) -> dict:
    change = {"edicion_id": edicion_id, "editado_en": editado_en, "accion": accion}
    return change | entry(*entry_args, **entry_kwargs)


def make_sheet_rows(*rows: tuple) -> list[dict]:
    """Build sheet rows numbered from 2. Tuples start with the code and may omit trailing fields."""
    return [
        dict(zip(schema.SHEET_SCHEMA.names, (n, *row))) for n, row in enumerate(rows, 2)
    ]


def make_arrow_table(spark_schema, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark, spark_schema, rows):
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def make_records_df(spark, rows):
    return make_df(spark, schema.RECORD_SCHEMA, rows)


def make_records_from_labels(spark, labels):
    return make_records_df(spark, [record(i, label) for i, label in enumerate(labels)])


def write_file(path: Path, spark_schema, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spark_schema, rows), path)
    return str(path)


def row_xml(row_no: int, values) -> str:
    """Build worksheet row XML with inline strings, booleans and numbers; ``None`` omits a cell."""
    cells = []
    for letter, value in zip(string.ascii_uppercase, values):
        if isinstance(value, str):
            body = f'<is><t xml:space="preserve">{escape(value)}</t></is>'
            cells.append(f'<c r="{letter}{row_no}" t="inlineStr">{body}</c>')
        elif value is not None:
            cell_type = "b" if isinstance(value, bool) else "n"
            cells.append(
                f'<c r="{letter}{row_no}" t="{cell_type}"><v>{value + 0}</v></c>'
            )
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def workbook_from_xml(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build an XLSX file whose first tab holds ``rows_xml`` but is stored after a dummy sheet."""

    def relationships_xml(*targets):
        items = "".join(
            f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{items}</Relationships>'

    def worksheet_xml(rows):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    tabs = '<sheet name="Codes" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{tabs}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": worksheet_xml(
            row_xml(1, HEADERS) + row_xml(2, ["decoy"])
        ),
        "xl/worksheets/sheet2.xml": worksheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(*rows, headers=HEADERS) -> bytes:
    return workbook_from_xml(
        "".join(row_xml(n, row) for n, row in enumerate([headers, *rows], 1))
    )


def plain_key(label: str | None) -> str | None:
    """Normalize a label to its join key (regex-free reference implementation)."""
    if label is None:
        return None
    rest = label.replace("\xa0", " ").lstrip(" -.")
    parsed = ""
    pending = ""
    while rest:
        close_index = rest.find(")")
        if rest[0] == "(" and close_index > 0 and "\n" not in rest[:close_index]:
            parsed = parsed + pending.rstrip(_WHITESPACE) + " "
            pending = ""
            rest = rest[close_index + 1 :].lstrip(_WHITESPACE)
        else:
            pending, rest = pending + rest[0], rest[1:]
    text = parsed + pending
    for start in range(text.rfind("\n") + 1, len(text) - 2):
        letter, *digits = text[start : start + 3]
        if letter in string.ascii_uppercase and all(
            digit in string.digits for digit in digits
        ):
            text = text[:start]
            break
    return text.upper().strip(_WHITESPACE)


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def add_typos(rng, text: str, num_edits: int, alphabet: str = "ABCDEÑÓ ") -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        inserted, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * inserted
            + text[position + removed :]
        )
    return text


def _sort_key(row: tuple) -> list:
    return [(v is None, float(f"{v:.6e}") if isinstance(v, float) else v) for v in row]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, nulls last."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as tuples ordered by ``sort_rows``, with timestamps in UTC."""
    return _table_rows((df.select(*columns) if columns else df).toArrow())


def _table_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df, statement: str, data_dir) -> None:
    """Assert that the DataFrame's schema and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _table_rows(actual), _table_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_native_readers_match(table) -> None:
    """Assert that direct Parquet reads match ``table.read()``: rows in Spark, count in PyArrow."""
    df = table.read()
    assert collect_sorted_rows(
        table.spark.read.parquet(table.path), *df.columns
    ) == collect_sorted_rows(df)
    assert pq.read_table(table.path).num_rows == df.count()


@contextmanager
def damaged(paths):
    """Temporarily corrupt files so that reading them fails, then restore them."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path in originals:
        path.write_bytes(b"damaged")
    yield
    for path, content in originals.items():
        assert path.read_bytes() == b"damaged"
        path.write_bytes(content)


def _is_close(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, abs_tol=1e-9) if both_floats else a == b


@contextmanager
def settings(spark, values: dict):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(place: str, surfaces_as=InterruptedError):
    """Inject and expect a failure after data files are written but before their commit marker."""
    original_publish = files.publish_json

    def publish_or_fail(spark, path, content):
        if f"/{place}" in path:
            raise InterruptedError(path)
        original_publish(spark, path, content)

    with patch.object(files, "publish_json", publish_or_fail), pytest.raises(
        surfaces_as
    ):
        yield
