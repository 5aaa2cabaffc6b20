"""Build small tables and workbooks for tests."""

import io
import zipfile
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_dataset(name: str = "bus", measure: str | None = "daily", **overrides) -> dict:
    """Build a dataset manifest row."""
    defaults = dict(
        dataset_name=name,
        organization_name=f"{name} board",
        service_name=f"{name} service",
        reporting_unit="day" if measure == "daily" else "month",
        ridership_measure=measure,
        geographic_grain="stop",
        gtfs_dataset_name="feed",
        gtfs_snapshot_date=date(2026, 1, 14),
        period_format="yyyy-MM-dd",
        headers=dict(
            period="Date", stop_id="Stop ID", stop_name="Stop Name", boardings="Ons"
        ),
    )
    return defaults | overrides


def count(start: str, end: str | None = None, **fields) -> dict:
    """Build a row of the long-format counts table."""
    defaults = dict(
        dataset_name="bus",
        start_date=date.fromisoformat(start),
        end_date=date.fromisoformat(end or start),
        stop_id="1",
        received_at=datetime(2025, 10, 1),
    )
    return defaults | fields


def make_gtfs_stop(
    stop_id: str, name: str | None, lat=34.0, lon=-118.0, **fields
) -> dict:
    """Build a GTFS stop row for the default feed used by ``make_dataset``."""
    defaults = dict(gtfs_dataset_name="feed", gtfs_snapshot_date=date(2026, 1, 14))
    return (
        defaults
        | dict(stop_id=stop_id, stop_name=name, stop_lat=lat, stop_lon=lon)
        | fields
    )


def make_workbook(
    rows: dict[int, list], shared_strings: bool = True, date_format: int | str = 14
) -> bytes:
    """Build an ``.xlsx`` file with ``rows``, keyed by number, on its first sheet (sheet2.xml)."""
    string_items: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            days = (
                datetime.fromisoformat(str(value)) - datetime(1899, 12, 30)
            ) / timedelta(days=1)
            return f'<c r="{address}" s="1"><v>{days:.15g}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:2], value[2:]))
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        string_items.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
        return f'<c r="{address}" t="s"><v>{len(string_items) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        letters = [
            prefix + chr(ord("A") + index)
            for prefix in ("", "A")
            for index in range(26)
        ]
        cells = [
            render_cell(f"{col}{row_no}", v)
            for col, v in zip(letters, values)
            if v is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheet_data = f"<sheetData>{''.join(render_row(*entry) for entry in rows.items())}</sheetData>"
    targets = {
        "a": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "b": ("worksheet", "worksheets/sheet1.xml"),
        "c": ("styles", "styles.xml"),
        "d": ("sharedStrings", "sharedStrings.xml"),
    }
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_LINK_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    sheets = (
        '<sheets><sheet name="Data" r:id="a"/><sheet name="Notes" r:id="b"/></sheets>'
    )
    format_id = date_format if isinstance(date_format, int) else 164
    formats = f'<numFmts><numFmt numFmtId="164" formatCode={quoteattr(str(date_format))}/></numFmts>'
    styles = (
        f'{formats}<cellXfs><xf numFmtId="0"/><xf numFmtId="{format_id}"/></cellXfs>'
    )
    parts = {
        "workbook.xml": f'<workbook {_SHEET_NS} xmlns:r="{_LINK_NS}">{sheets}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships {_PACKAGE_NS}>{relationships}</Relationships>",
        "styles.xml": f"<styleSheet {_SHEET_NS}>{styles}</styleSheet>",
        "sharedStrings.xml": f"<sst {_SHEET_NS}>{''.join(string_items)}</sst>",
        "worksheets/sheet1.xml": f"<worksheet {_SHEET_NS}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {_SHEET_NS}>{sheet_data}</worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()
