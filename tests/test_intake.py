"""Tests that every landing file is loaded or rejected, using synthetic valid and corrupt files."""

import csv
import io
import json
import struct
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from stopflow.arrow_files import read_lines
from stopflow.sources.sheets import decode_files
from stopflow.sources.xlsx import first_sheet
from tests.builders import table, make_workbook

EDGE_CASE_NAMES = [
    "пассажиры " * 12,
    "zones [2] {a,b}*",
    "export 10:30",
    "_march",
    ".april",
    "100% + %41",
]


def parsed_by_hand(text: str) -> tuple:
    try:
        rows = list(
            enumerate(csv.reader(io.StringIO(text, newline=""), strict=True), start=1)
        )
    except csv.Error:
        return None, []
    (_, header), *records = [row for row in rows if row[1]] or [(0, None)]
    return header, [
        (n, cells[: len(header)]) for n, cells in records if any(cells[: len(header)])
    ]


def test_csv_parsing_matches_stdlib_parser(spark):
    rng = Random(1)
    tokens = [
        "a",
        "é",
        " ",
        "\\",
        "#",
        ",",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"',
        ',"x,\r\n""y""",',
        ',""\n',
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    texts.append('h\n"' + 'long, ""quoted""\n' * 7000 + '"')
    rows = [
        (n, "f.CSV", ("﻿" * (n % 2) + text).encode()) for n, text in enumerate(texts)
    ]
    bad_rows = [
        (-1, "latin.csv", b"caf\xe9"),
        (-2, "none.csv", None),
        (-3, "csv", b"a"),
        (-4, "cut.xlsx", b"PK"),
    ]
    files = table(
        spark, "file_id long, file_name string, content binary", rows + bad_rows
    )
    actual = {
        row.file_id: (row.header, row.records)
        for row in decode_files(files, []).collect()
    }
    assert actual == dict(enumerate(map(parsed_by_hand, texts))) | {
        row[0]: (None, []) for row in bad_rows
    }


@pytest.mark.parametrize("run_bytes", [1, 3, 4, 100])
def test_line_aligned_splits_reconstruct_file(tmp_path, run_bytes):
    content = b"one\n\nthree and more\r\nx\nlast"
    (tmp_path / "lines").write_bytes(content)
    starts = range(0, len(content) + 1, run_bytes)
    splits = [
        read_lines((tmp_path / "lines").as_uri(), start, start + run_bytes)
        for start in starts
    ]
    assert b"".join(splits) == content and all(
        split.endswith((b"\n", b"last")) for split in splits if split
    )


def test_csv_ingest_handles_edge_case_names_and_rerun_removes_stale_output(
    spark, home, run
):
    (home / "landing/van").mkdir()
    for index, name in enumerate(EDGE_CASE_NAMES):
        (home / f"landing/van/{name}.csv").write_text(f"Stop ID\n0{index}\n")
    run("ingest-csv --source @landing --target @out")
    assert sorted(pq.read_table(home / "out/van_by_stop")["stop_id"].to_pylist()) == [
        f"0{n}" for n in range(6)
    ]
    assert pq.read_table(home / "out/refused")["file_name"].to_pylist() == ["empty.csv"]

    for file in (home / "landing/van").iterdir():
        file.write_text('"cut off')
    run("ingest-csv --source @landing --target @out")
    assert [folder.name for folder in home.glob("out/*_by_stop")] == ["bus_by_stop"]
    assert pq.read_table(home / "out/refused").num_rows == 1 + len(EDGE_CASE_NAMES)


def test_excel_ingest_accepts_any_header_and_removes_output_when_unreadable(
    spark, home, run
):
    workbook = home / "landing/bus/_odd 10:30.xlsx"
    workbook.write_bytes(make_workbook({1: ["__row_no__", 'a\r\n"b"'], 4: ["x", 1]}))
    run("ingest-excel --source @landing --target @out")
    (converted,) = home.glob("out/workbooks/bus/*odd*")
    assert [tuple(row.values()) for row in pq.read_table(converted).to_pylist()] == [
        (4, "x", "1")
    ]
    workbook.write_bytes(b"")
    run("ingest-excel --source @landing --target @out")
    assert not converted.exists()
    assert pq.read_table(home / "out/refused")["file_name"].to_pylist() == [
        workbook.name
    ]


@pytest.mark.parametrize(
    ("date_format", "text"),
    [
        (14, "2025-09-03"),
        (15, "2025-09-03"),
        (22, "2025-09-03 18:00:00"),
        ("[$-409]mmm\\ d, yyyy;@", "2025-09-03"),
        ("dd.mm.yy h:mm AM/PM", "2025-09-03 18:00:00"),
        ('[Red]0.00 "days"', "45903.75"),
        ("[h]:mm", "45903.75"),
        ("General", "45903.75"),
    ],
)
def test_detects_workbook_dates_from_number_format(date_format, text):
    content = make_workbook({1: [datetime(2025, 9, 3, 18)]}, date_format=date_format)
    assert list(first_sheet(content)) == [(1, [text])]


def test_schema_inference_uses_majority_type_unless_overridden(home, run):
    rows = {
        1: ["Date", "Stop ID", "Ons", "Zip"],
        2: [date(2025, 9, 4), 2, "1,200", "0123"],
        3: [date(2025, 9, 5), 3, "n/a", 9],
    }
    (home / "landing/bus/more.xlsx").write_bytes(
        make_workbook(rows, date_format="d mmm yy")
    )
    run("ingest-tables --source @landing --manifest @manifest --target @out")
    counts = pq.read_table(home / "out/tables/bus/counts").drop_columns(
        ["source-dataset", "source-file"]
    )
    assert (
        dict(date=datetime(2025, 9, 4), ons=1200.0, stop_id="2", zip="0123")
        in counts.to_pylist()
    )
    assert sorted(pq.read_table(home / "out/misfits")["text"].to_pylist()) == [
        "2025-09-02",
        "Total",
        "n/a",
    ]
    sites = pq.read_table(home / "out/tables/bus/sites")
    assert json.loads(sites.schema.metadata[b"geo"])["primary_column"] == "geometry"
    assert list(sites.to_pylist()[0].values())[2:] == [
        "Clinic",
        -118.5,
        34.5,
        struct.pack("<BIdd", 1, 1, -118.5, 34.5),
    ]

    run(
        "ingest-tables --source @landing --manifest @manifest --target @out "
        "--types bus.ons=string date=timestamp_ntz"
    )
    assert pq.read_table(home / "out/misfits")["text"].to_pylist() == ["Total"]
