"""Edge-case rows for every input table. All data, including the corrupt files, is synthetic.

Values are drawn from small pools, so that nulls, ties, duplicates and key collisions all occur.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stopflow.sources.tables import TABLE_SCHEMAS
from tests.builders import make_arrow_table, make_dataset, make_gtfs_stop, make_workbook

SNAPSHOTS = [date(2024, month, 1) for month in range(1, 7)] + [date(2026, 1, 14)]
IDS = ["1", "01", "2", "3", "4", "5", "é7", "name:x"]
MAIN_STREETS = ["Main St", " MAIN\tst ", "Main St [2]", "Mian St"]
NAMES = [*MAIN_STREETS, "Élm Sq", "Elm Sq", "𝒳 Yard", "A", " \n"]
FEED_NAMES = ["Main St", "Elm Sq", "elm  sq", "𝒴 Yard", "Élm Sq", None, ""]
COORDINATE_PAIRS = [
    (34.0, -118.0),
    (34.0003, -118.0),
    (34.0, -118.0009),
    (34.0012, -118.0004),
    (34.01, -118.01),
    (0.0, 0.0),
    (-118.0, 34.0),
    (34.0, None),
    (None, None),
]
FULL_HEADERS = dict(
    period="Date",
    day_label="Day Type",
    stop_sequence="Seq.",
    stop_id="Stop ID",
    stop_name="Stop Name",
    stop_lat="Lat",
    stop_lon="Lon",
    point_role="POINT_ROLE",
    boardings="Ons",
    alightings="Offs",
)
PERIOD_CELLS = {
    "M/d/yyyy": ["9/1/2025", "09/02/2025", "2/30/2025", "9/1/25", "2025-09-01"],
    "yyyyMMdd": ["20250901", "20251301", "2025091", "00000101"],
    "yyyy-MM-dd HH:mm:ss": ["2025-03-09 02:30:00", "2025-09-01 24:00:00", "2025-09-01"],
    "yyyy-MM": ["2024-02", "2024-2", "2024-00", "2024-02-01"],
    "FYyyyy": ["FY2025", "fy2025", "FY25"],
    "yyyy-MM-dd/yyyy-MM-dd": [
        "2025-01-01/2025-03-31",
        "2025-03-31/2025-01-01",
        "2025-01-01/2025-02-29",
        "2025-02-29/2025-03-01",
    ],
}


def _make_datasets(_) -> list[dict]:
    shared = dict(organization_name='The "Joint", Board', service_name="Línea")
    return [
        make_dataset(
            "bus", notes=' two\r\nlines, "quoted" \\ #\n', headers=FULL_HEADERS
        ),
        make_dataset("gate", "total", geographic_grain="transaction", headers=None),
        make_dataset(
            "tram", "total", gtfs_snapshot_date=SNAPSHOTS[0], notes="trailing\\"
        ),
        make_dataset("rail", "avg_daily", **shared),
        make_dataset("rail bands", "avg_time_of_day", gtfs_dataset_name=None, **shared),
        make_dataset("van", "guessed"),
        make_dataset(
            "wide",
            "avg_daily",
            period_format="yyyy-MM",
            wide_headers=["Weekday", None, "Saturday", "WEEKDAY", "Sunday"],
        ),
        *(
            make_dataset(f"format {index}", "total", period_format=period_format)
            for index, period_format in enumerate(PERIOD_CELLS)
        ),
    ]


def _make_counts(pick: random.Random) -> list[dict]:
    periods = [
        (date(2025, 5, 1), date(2025, 5, 31)),
        (date(2025, 5, 1), date(2025, 11, 30)),
        (date(2025, 11, 1), date(2025, 11, 30)),
        (date(2025, 9, 2), date(2025, 9, 4)),
        (date(2025, 12, 31), date(2025, 12, 1)),
    ]
    rows = []
    for _ in range(2500):
        name = pick.choice(
            [*["bus"] * 3, "gate", "tram", "rail", "rail bands", "van", "new"]
        )
        day = date(pick.choice([2024, 2025, 2025]), 8, 20) + timedelta(
            days=pick.randrange(75)
        )
        is_daily = pick.random() < (0.95 if name in ("bus", "gate", "new") else 0.1)
        start, end = (day, day) if is_daily else pick.choice(periods)
        stop_id = pick.choice([*IDS, "1", "1", "1", None, None, None])
        lat, lon = pick.choice(
            COORDINATE_PAIRS[-2:] + [COORDINATE_PAIRS[1]]
            if stop_id == "2"
            else COORDINATE_PAIRS
        )
        row = dict(
            dataset_name=name,
            start_date=start,
            end_date=end,
            day_label=pick.choice(
                [
                    None,
                    " ",
                    "All",
                    "WEEKDAY ",
                    "Saturday",
                    "sunday",
                    "Weekend",
                    "Holiday",
                    "School",
                ]
            ),
            time_period=pick.choice([None, "", "AM  Peak", "am peak", "Night"]),
            route_id=pick.choice([None, "7", "07"]),
            route_name=pick.choice([None, "Zed", "Éast"]),
            direction=pick.choice([None, "Up", "Up"]),
            trip_id=pick.choice([None, "a", "b"]),
            stop_sequence=pick.choice([None, 1, 2, 10]),
            stop_id=stop_id,
            stop_name=None if stop_id == "3" else pick.choice([*NAMES, None]),
            stop_lat=lat,
            stop_lon=lon,
            boardings=pick.choice([None, 0.0, 1.0, 2.25, 4.0, -1.0, 300.0]),
            alightings=pick.choice([None, 0.0, 1.0, 3.5]),
            ridership=pick.choice([None, None, None, 9.0]),
            received_at=datetime(2025, 10, 30) + timedelta(days=pick.randrange(3)),
        )
        rows += [row] * pick.choice([1, 1, 2])
        if pick.random() < 0.1:
            rows.append(row | dict(boardings=None, received_at=datetime(2025, 10, 31)))
    return rows


def _make_taps(pick: random.Random) -> list[dict]:
    rows = []
    for index in range(500):
        # Both nights include a DST transition in the test session's time zone.
        evening = pick.choice([datetime(2025, 3, 8, 20), datetime(2025, 11, 1, 20)])
        event_time = evening + timedelta(
            minutes=20 * pick.randrange(60), seconds=pick.randrange(2)
        )
        rows.append(
            dict(
                tap_id=-index - 1,
                dataset_name=pick.choice(["gate", "new"]),
                tapped_at=None if index % 50 == 0 else event_time,
                card_id=pick.choice([None, 1, 1, 2, 2**62]),
                route_id=pick.choice([None, "7", "8"]),
                stop_id=pick.choice([None, *IDS[:3]]),
                riders=pick.choice([None, 0, 1, -1, 2**31 - 1]),
                received_at=event_time,
            )
        )
    return rows + pick.sample(rows, 100)


def _make_gtfs_stops(pick: random.Random) -> list[dict]:
    rows = []
    for index, snapshot in enumerate(SNAPSHOTS):
        overrides = dict(gtfs_snapshot_date=snapshot)
        rows.append(
            make_gtfs_stop(f"r{index}", "Depot", 34.02 + index * 0.0003, **overrides)
        )
        rows.append(
            make_gtfs_stop(
                f"s{index // 3}", " DEPOT", 34.0201 + index * 0.0003, **overrides
            )
        )
        for stop_id, name in zip(IDS, FEED_NAMES):
            for _ in range(pick.choice([0, 1, 1, 1, 2])):
                rows.append(
                    make_gtfs_stop(
                        stop_id,
                        name,
                        *pick.choice(COORDINATE_PAIRS[:2] * 4 + COORDINATE_PAIRS),
                        **overrides,
                    )
                )
    chain = [(f"c{step}", "Row", 34.0 + step * 0.00085) for step in range(40)]
    return rows + [make_gtfs_stop(*stop, gtfs_dataset_name="chain") for stop in chain]


def _make_scheduled_stops(pick: random.Random) -> list[dict]:
    points = [
        None,
        "POINT EMPTY",
        " pOiNt ( -118  34.5 ) ",
        "POINT(1 2 3)",
        "POINT(1 2)\n",
    ]
    rows = [
        dict(
            service_date=pick.choice(
                [None, *(date(2025, 9, day) for day in range(1, 8))]
            ),
            gtfs_dataset_name="feed",
            stop_id=pick.choice(IDS),
            n_trips=pick.choice([None, 0, 1, 25]),
            route_ids=pick.choice([None, [], ["7", None, "7"]]),
            pt_geom=pick.choice(points),
        )
        for _ in range(120)
    ]
    for step in range(5):
        routes = [f"{step}", f"{step + 1}"] if step < 4 else ["island"]
        rows.append(
            dict(gtfs_dataset_name="chain", stop_id=f"c{step}", route_ids=routes)
        )
    return [row | dict(stop_day_key=-index - 1) for index, row in enumerate(rows)]


def _make_point_arrays() -> list[list | None]:
    a, b, c, far = (f"POINT({lon} {lat})" for lat, lon in COORDINATE_PAIRS[1:5])
    return [
        None,
        [],
        [a],
        [a, a],
        [a, b, b, c, b, a],
        [far, "POINT(-118.0001 33.5)", "POINT(-118.0001 34.5)"],
        [a, None, b],
        [a, "POINT EMPTY"],
        [a, "POINT(0 0)", c],
        ["POINT(0 0)", "POINT(0.00001 0)"],
    ]


def _make_shapes(_) -> list[dict]:
    defaults = dict(
        month_first_day=date(2025, 10, 1), gtfs_dataset_name="feed", shape_id="odd"
    )
    return [
        defaults | dict(shape_key=-n - 1, pt_array=line)
        for n, line in enumerate(_make_point_arrays())
    ]


def _make_vehicle_paths(_) -> list[dict]:
    defaults = dict(
        service_date=date(2025, 9, 30), gtfs_dataset_name="feed", trip_id='a "b"\n\\'
    )
    pairs = [
        (line, shape_key)
        for line in _make_point_arrays()
        for shape_key in (None, -3, -4, -5, -9, -99)
    ]
    return [
        defaults | dict(path_key=2**62 + index, shape_key=shape_key, pt_array=line)
        for index, (line, shape_key) in enumerate(pairs)
    ]


def _make_geo_files(_) -> list[dict]:
    def make_square(lon: float, lat: float, half_side: float) -> list:
        corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
        return [[lon + half_side * x, lat + half_side * y] for x, y in corners]

    def make_feature(
        feature_id: str | None,
        geometry_type: str | None,
        coordinates=None,
        **properties,
    ) -> dict:
        geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
        properties |= {
            "feature_id": feature_id,
            "layer": "zone",
            "name": 'é "q"\n',
            "extra": {"a": [1]},
        }
        return {"geometry": geometry, "properties": properties, "type": "Feature"}

    shell = make_square(-118.0, 34.0, 0.05)
    hole = make_square(-118.0, 34.0003, 0.0001)
    features = [
        make_feature("007", "Polygon", [shell, hole], population=10),
        make_feature(
            "7",
            "MultiPolygon",
            [[shell], [make_square(-118.01, 34.01, 0.02)]],
            population=0,
        ),
        make_feature("7", "Polygon", [shell], population=2**40),
        make_feature("far", "Polygon", [make_square(1e-05, 0, 1)]),
        make_feature(None, "Polygon", [shell]),
        make_feature("point", "Point", [-118, 34]),
        make_feature("nothing", None),
        {"type": "Feature", "properties": None, "geometry": None},
    ]
    collection = json.dumps(
        {"features": features, "type": "FeatureCollection"}, indent=1
    )
    lines = [json.dumps(feature) for feature in features]
    files = {
        "whole, (1).geojson": collection,
        "cut.geojson": collection[:-2],
        "trailing.geojson": collection + " x",
        "lone.geojson": lines[0],
        "empty.geojson": "",
        "lines.geojsonl": "\r\n".join(
            [lines[0][:40], "", lines[1] + lines[2], "[1]", *lines]
        ),
    }
    numbered_files = enumerate(files.items(), start=1)
    return [
        dict(geo_file_id=-n, file_name=name, content=text)
        for n, (name, text) in numbered_files
    ]


def _make_uploads(_) -> list[dict]:
    ragged_csv = (
        "\ufeffONS,date,Stop-ID,Stop Name,Point Role,seq_,Lat,Lon,2nd 'Door'\r\n"
        '"1,234",2025-09-02, 01 ,"Main ""St"",\r\n\\#",,3,34.0,-118.0,NA,beyond\r\n'
        "\r\n,,,,,,,,,beyond\r\n"
        "n/a,2025-09-02,,Main St [2],t,1.0\r\n"
        ",2025-09-02,3,Point, T \r\n"
        "5,2025-02-30,3\r\nTotal\r\n  \r\n"
        f"-0.5, 2025-09-03 ,,{'x' * 140_000},,99999999999,.5,1e3\r\n"
    ).encode()
    counts_sheet = {
        1: ["Date", "Ons", "Stop ID", "Stop Name"],
        2: [date(2025, 9, 2), 7.25, "01", "A & <B>"],
        5: ["2025-09-03", None, None, " Main St"],
        6: [None] * 27 + ["beyond"],
    }
    sites_sheet = {
        1: ["y", "note", "name", "x", "note"],
        2: [34.0, "n", "Clinic", -118.0],
        3: [" 34.001 ", None, None, "-1,18.0"],
        4: ["n/a", None, "Nowhere", -118.0],
        7: [36.0, None, "Remote", -115.0],
    }
    revised_csv = (
        b"Date,Stop ID,Seq.,Ons\n2025-09-02,01,3,6\n2025-09-02,01,3,6\n2025-09-02,1,,1"
    )
    count_files = [
        ("bus", "a, b (1) [v2].CSV", ragged_csv),
        ("bus", "_copy: 100%+é.csv", ragged_csv),
        ("bus", "revised.csv", revised_csv),
        ("bus", "header only.csv", b"Date,Unheard Of\n"),
        ("bus", "empty.csv", b""),
        ("bus", "colliding.csv", b"Stop ID,stop.id\n" + b"1,2\n" * 5000),
        ("bus", "blank header.csv", b"Date,,Ons\n2025-09-02,1,2\n"),
        ("bus", "open quote.csv", b'Date,Ons\n2025-09-02,1\n2025-09-03,"2'),
        ("bus", "not text.csv", b"Date,Ons\n2025-09-02,\xff\n"),
        ("bus", "notes.txt", revised_csv),
        ("bus", "shared.xlsx", make_workbook(counts_sheet)),
        ("bus", "inline.v2.XLSX", make_workbook(counts_sheet, shared_strings=False)),
        ("bus", "cases.xlsx", make_workbook({1: ["Ons", "ONS", "a.b"], 2: [1, 2, 3]})),
        ("bus", "gap.xlsx", make_workbook({1: ["Date", None, "Ons"], 2: [1, 2, 3]})),
        ("bus", "bare.xlsx", make_workbook({1: ["Date"]})),
        ("bus", "cut.xlsx", make_workbook(counts_sheet)[:300]),
        ("gate", "no layout.csv", revised_csv),
        ("new/one", "unlisted.csv", revised_csv),
        (
            "wide",
            "wide.csv",
            b"Date,Stop Name,WEEKDAY,saturday\n2025-05,A,5,x\n2025-05,B,,\n",
        ),
    ]
    for index, cells in enumerate(PERIOD_CELLS.values()):
        lines = ["Date,Stop ID,Ons", *(f"{cell},1,30" for cell in cells)]
        count_files.append(
            (f"format {index}", "periods.csv", "\n".join(lines).encode())
        )
    site_files = [
        ("bus", "places.xlsx", make_workbook(sites_sheet)),
        ("bus", "lost places.xlsx", b"PK"),
    ]
    return [
        dict(
            file_id=index - 5,
            dataset_name=dataset_name,
            file_name=file_name,
            file_kind="counts" if index < len(count_files) else "sites",
            received_at=datetime(2026, 3, 8, 2, 30)
            + timedelta(seconds=(index // 2) / 4),
            content=content,
        )
        for index, (dataset_name, file_name, content) in enumerate(
            count_files + site_files
        )
    ]


_EDGE_CASE_BUILDERS = {
    "agency_datasets": _make_datasets,
    "agency_files": _make_uploads,
    "fare_taps": _make_taps,
    "geo_files": _make_geo_files,
    "gtfs_stops": _make_gtfs_stops,
    "holidays": lambda _: [dict(holiday_date=date(2025, 11, 8))] * 2,
    "route_shapes": _make_shapes,
    "scheduled_stops": _make_scheduled_stops,
    "stop_counts": _make_counts,
    "vehicle_paths": _make_vehicle_paths,
}


def write_with_edge_case_rows(
    source_dir: Path, target_dir: Path, seed: int = 7
) -> None:
    """Copy the input tables, adding the edge-case rows and randomizing the row order."""
    rng = random.Random(seed)
    for name, schema in TABLE_SCHEMAS.items():
        edge_cases = make_arrow_table(schema, _EDGE_CASE_BUILDERS[name](rng))
        combined = pa.concat_tables(
            [
                pq.read_table(source_dir / f"{name}.parquet").cast(edge_cases.schema),
                edge_cases,
            ]
        )
        permutation = rng.sample(range(len(combined)), len(combined))
        pq.write_table(combined.take(permutation), target_dir / f"{name}.parquet")
