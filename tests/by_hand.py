"""Plain-Python, row-by-row reference implementations of the file ingestion jobs."""

import calendar
import csv
import io
import json
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from stopflow import schemas

NUMERIC_COLUMNS = ["stop_lat", "stop_lon", "boardings", "alightings", "ridership"]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def normalize_header(header: str) -> str:
    name = re.sub("['\"]", "", re.sub(r"[ &().\-/]", "_", header.lower()))
    return "_" + name if name[:1].isdigit() else name


def number(cell: str | None) -> float | None:
    text = (cell or "").replace(",", "").strip(" ")
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


class DateCell(str):
    """The text of a workbook cell that holds a date."""


def _read_sheet_rows(content: bytes) -> list[tuple[int, list[str]]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, name: str) -> list:
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(name)
            if exists
            else []
        )

    def get_text(node, name: str) -> str:
        return "".join(
            t.data for tag in node.getElementsByTagName(name) for t in tag.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    styles = find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    rows = []
    for row in find_elements("xl/" + target.removeprefix("/xl/"), "row"):
        cells = {}
        for cell in row.childNodes:
            *prefix, last_letter = re.match("[A-Z]+", cell.getAttribute("r"))[
                0
            ].encode()
            value = get_text(cell, "v") + get_text(cell, "t")
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            elif (
                styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
                == "14"
            ):
                value = DateCell(date(1899, 12, 30) + timedelta(int(value)))
            cells[26 * sum(letter - 64 for letter in prefix) + last_letter - 65] = value
        rows.append(
            (
                int(row.getAttribute("r")),
                [cells.get(i, "") for i in range(max(cells) + 1)],
            )
        )
    return rows


def read_file(upload: dict) -> tuple[list[str] | None, list[tuple[int, list[str]]]]:
    """Return a file's header (None if the file is unreadable) and its numbered data records."""
    name = upload["file_name"].lower()
    content = upload["content"]
    csv.field_size_limit(10**8)
    try:
        if name.endswith(".csv"):
            stream = io.StringIO(content.decode("utf-8-sig"), newline="")
            rows = list(enumerate(csv.reader(stream, strict=True), start=1))
        else:
            rows = _read_sheet_rows(content)
    except (csv.Error, UnicodeDecodeError, zipfile.BadZipFile):
        rows = []
    if not rows:
        return None, []
    header = rows[0][1]
    return header, [
        (row_no, cells) for row_no, cells in rows[1:] if any(cells[: len(header)])
    ]


def is_valid_header(header: list[str] | None) -> bool:
    return header is not None and all(header) and len(set(header)) == len(header)


def label_cells(header: list[str], cells: list[str]) -> list[str]:
    return sorted(f"{name}={cell}" for name, cell in zip(header, cells) if cell)


def _parse_period(cell: str, period_format: str) -> tuple[date, date] | None:
    pattern = re.sub("[yMdHms]", "[0-9]", period_format)
    if not re.fullmatch(
        r"\d\d?/\d\d?/\d{4}" if period_format == "M/d/yyyy" else pattern, cell
    ):
        return None
    parts = [int(digits) for digits in re.findall("[0-9]+", cell)]
    try:
        match period_format:
            case "yyyy-MM":
                return date(*parts, 1), date(*parts, calendar.monthrange(*parts)[1])
            case "FYyyyy":
                return date(parts[0] - 1, 7, 1), date(parts[0], 6, 30)
            case "yyyy-MM-dd/yyyy-MM-dd":
                return date(*parts[:3]), date(*parts[3:])
            case "M/d/yyyy":
                day = date(parts[2], parts[0], parts[1])
            case "yyyyMMdd":
                day = date.fromisoformat(cell)
            case _:
                day = datetime(*parts).date()
    except ValueError:
        return None
    return day, day


@dataclass
class Submission:
    """An uploaded count file and its standardization results."""

    upload: dict
    refusal: str | None = None
    header: list[str] = field(default_factory=list)
    expected_header: set[str] = field(default_factory=set)
    is_wide: bool = False
    texts: list[dict] = field(default_factory=list)
    typed: list[dict] = field(default_factory=list)
    rows: list[dict] = field(default_factory=list)


def _standardize_submission(upload: dict, layout: dict | None) -> Submission:
    header, records = read_file(upload)
    if layout is None or header is None:
        return Submission(upload, "unreadable" if layout else "unlisted_dataset")
    header = [normalize_header(name) for name in header]
    if not is_valid_header(header):
        return Submission(upload, "bad_header")
    mapping = {
        key: normalize_header(name)
        for key, name in (layout["headers"] or {}).items()
        if name
    }
    labels = {
        normalize_header(label): label
        for label in reversed(layout["wide_headers"] or [])
        if label
    }
    result = Submission(
        upload, None, header, {*mapping.values(), *labels}, bool(labels)
    )
    for row_no, cells in records:
        record = {name: value.strip(" ") or None for name, value in zip(header, cells)}
        raw = {key: record.get(mapping.get(key)) for key in schemas.MAPPED_FIELDS}
        day_counts = {
            label: record[name] for name, label in labels.items() if record.get(name)
        }
        sequence = raw["stop_sequence"] or ""
        values = {key: number(raw[key]) for key in NUMERIC_COLUMNS}
        values["stop_sequence"] = (
            int(sequence) if re.fullmatch(r"\d{1,9}", sequence) else None
        )
        period = _parse_period(raw["period"] or "", layout["period_format"])
        parsed = [values[key] for key in values if raw[key]] + list(
            map(number, day_counts.values())
        )
        quality_flags = {
            "timepoint": raw["point_role"] == "T",
            "missing_period": raw["period"] is None,
            "bad_period": period is None,
            "bad_number": None in parsed,
        }
        id_match = re.fullmatch(r".* \[([0-9]+)\]", raw["stop_name"] or "", re.DOTALL)
        row = (
            upload
            | raw
            | values
            | dict(zip(["start_date", "end_date"], period or [None] * 2))
        )
        row |= dict(
            row_no=row_no, reason=next(filter(quality_flags.get, quality_flags), None)
        )
        row["stop_id"] = raw["stop_id"] or (id_match and id_match[1])
        result.texts.append(upload | raw | dict(row_no=row_no))
        result.typed.append(row)
        if row["reason"] in (None, "bad_number"):
            unpivoted = [
                row | dict(day_label=label, ridership=number(v))
                for label, v in day_counts.items()
            ]
            result.rows += unpivoted if labels else [row]
    return result


@cache
def submissions(data_dir: str) -> list[Submission]:
    """Return the standardized count files in arrival order."""
    layouts = {
        row["dataset_name"]: row for row in read_rows(data_dir, "agency_datasets")
    }
    uploads = [
        row
        for row in read_rows(data_dir, "agency_files")
        if row["file_kind"] == "counts"
    ]
    uploads.sort(key=lambda row: (row["received_at"], row["file_id"]))
    return [
        _standardize_submission(upload, layouts.get(upload["dataset_name"]))
        for upload in uploads
    ]


def identity(row: dict) -> tuple:
    """Return the natural key shared by all versions of a count record."""

    def normalize_field(name: str) -> str:
        return " ".join(re.findall("[^ \t\r\n]+", (row[name] or "").lower()))

    stop_key = (
        ("name", normalize_field("stop_name"))
        if row["stop_id"] is None
        else ("id", row["stop_id"])
    )
    key_columns = "dataset_name start_date end_date time_period route_id direction trip_id stop_sequence"
    return (
        stop_key,
        normalize_field("day_label"),
        *(row[name] for name in key_columns.split()),
    )


def get_latest_rows(data_dir: str) -> list[dict]:
    """Return each natural key's standardized rows from the latest file that contains it."""
    rows = [row for submission in submissions(data_dir) for row in submission.rows]
    latest_file_ids = {identity(row): row["file_id"] for row in rows}
    return [row for row in rows if latest_file_ids[identity(row)] == row["file_id"]]


def read_sites(data_dir: str) -> list[tuple]:
    """Return ``(file_id, row_no, name, x, y)`` for every record in the site files."""
    sites = []
    for upload in read_rows(data_dir, "agency_files"):
        if upload["file_kind"] == "sites":
            header, records = read_file(upload)
            for row_no, cells in records:
                record = dict(zip(header, cells))
                x = number(record.get("x"))
                y = number(record.get("y"))
                sites.append(
                    (upload["file_id"], row_no, record.get("name") or None, x, y)
                )
    return sites


def read_map_features(data_dir: str) -> list[tuple[int, dict, dict]]:
    """Return the file ID, properties and geometry of every GeoJSON feature."""
    features = []
    for file in read_rows(data_dir, "geo_files"):
        is_line_delimited = file["file_name"].endswith(".geojsonl")
        for text in (
            file["content"].split("\n") if is_line_delimited else [file["content"]]
        ):
            try:
                document = dict(json.loads(text))
            except (TypeError, ValueError):
                continue
            for feature in (
                [document] if is_line_delimited else document.get("features", [])
            ):
                if not is_line_delimited or feature.get("type") == "Feature":
                    parts = (
                        feature.get(part) or {} for part in ("properties", "geometry")
                    )
                    features.append((file["geo_file_id"], *parts))
    return features


def read_zones(data_dir: str) -> list[tuple[dict, list]]:
    """Return the properties and polygons of every zone feature in the map layers."""
    zones = []
    for _, properties, geometry in read_map_features(data_dir):
        if (
            properties.get("layer") == "zone"
            and properties.get("feature_id") is not None
        ):
            if geometry.get("type") == "MultiPolygon":
                zones.append((properties, geometry["coordinates"]))
            elif geometry.get("type") == "Polygon":
                zones.append((properties, [geometry["coordinates"]]))
    return zones


def total(values) -> float | None:
    """Sum the non-null values, or return None if there are none."""
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None
