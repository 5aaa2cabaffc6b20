"""Decode CSV files and workbooks whose headers differ from file to file.

Spark's CSV reader applies one schema to all files, and cannot number a file's records or reject an
entire file. Files are therefore split into records and cells by column expressions, in the JVM.
Python only converts workbooks, for which Spark has no reader, to CSV text for the same parser.
"""

import csv
import io
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.arrow_files import iter_array_batches
from stopflow.functions.columns import prevent_inlining
from stopflow.functions.text import clean_header, strip_bom
from stopflow.sources.xlsx import first_sheet

Records = Iterator[tuple[int, list[str]]]
Decoders = Mapping[str, Callable[[bytes], Records]]

_RECORDS_PER_BLOCK = 2048

# RFC 4180. A record must start where the previous one ended, so matching stops at malformed input.
_CELL = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD = rf"\G{_CELL}(?:,{_CELL})*+(?:\r\n?|\n|\z)"

# Exceptions the decoders raise when content is corrupt or not in the expected format.
_DECODE_ERRORS = (
    ElementTree.ParseError,
    EOFError,
    LookupError,
    NotImplementedError,
    OverflowError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)


def _decode_parquet_records(content: bytes) -> Records:
    """Yield the records of a workbook converted to Parquet. Its first column holds row numbers."""
    file = pq.ParquetFile(pa.BufferReader(content))
    yield 1, file.schema_arrow.names[1:]
    for batch in file.iter_batches(_RECORDS_PER_BLOCK, use_threads=False):
        rows = zip(*(column.fill_null("").to_pylist() for column in batch.columns[1:]))
        yield from zip(batch[0].to_pylist(), map(list, rows))


WORKBOOK_DECODERS = {"xlsx": first_sheet}
CONVERTED_WORKBOOK_DECODERS = {"parquet": _decode_parquet_records}


def _decode_to_csv(decoder: Callable[[bytes], Records], content: bytes) -> str | None:
    """Return CSV text with a blank line for each skipped row, or None on any decode error."""
    buffer, last_row_no = io.StringIO(newline=""), 0
    writer = csv.writer(buffer)
    try:
        for row_no, cells in decoder(content):
            buffer.write("\n" * (row_no - last_row_no - 1))
            writer.writerow(cells)
            last_row_no = row_no
    except _DECODE_ERRORS:
        return None
    return buffer.getvalue()


def _csv_text(decoders: Decoders) -> Column:
    """Return each file as CSV text; null if it is unsupported, corrupt or not UTF-8."""

    @F.arrow_udf("string")
    def convert(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for extensions, contents in batches:
            files = (
                (ext.as_py(), data.as_py()) for ext, data in zip(extensions, contents)
            )
            texts = (
                _decode_to_csv(decoders[ext], data) if data else None
                for ext, data in files
            )
            yield from iter_array_batches(texts, pa.string())

    extension = F.regexp_extract(F.lower("file_name"), r"\.(\w+)\z", 1)
    text = F.when(
        extension == "csv", F.try_validate_utf8(F.col("content").cast("string"))
    )
    if decoders:
        text = text.otherwise(
            convert(extension, F.when(extension.isin(*decoders), F.col("content")))
        )
    return strip_bom(text)


def _strip_line_ending(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r\n"))


def _split_cells(line: Column) -> Column:
    """Split a record into cells, skipping the cell regex in the common case of no quotes."""

    def unquote(cell: Column) -> Column:
        inner = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), inner).otherwise(cell)

    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL})"))
    return F.when(line.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(_strip_line_ending(line), ",")
    )


def decode_files(
    files: DataFrame,
    passthrough_columns: list[str],
    decoders: Decoders = WORKBOOK_DECODERS,
) -> DataFrame:
    """Decode each file into one or more blocks of ``header`` and ``records``.

    ``passthrough_columns`` are preserved. The extension of ``file_name`` determines the format: CSV
    or one of ``decoders``. An unreadable file has a null header. Blocks have a zero-based
    ``block_no`` and are repartitioned before their records are split into cells, so a large file
    does not cause a straggler task.
    """
    file_columns = list(dict.fromkeys([*passthrough_columns, "file_id", "file_name"]))
    lines = F.col("lines")
    first_row_no = F.col("block_no") * _RECORDS_PER_BLOCK + 1
    is_fully_parsed = F.try_element_at(lines, F.lit(-1)) == ""
    header_no = F.array_position(
        F.transform(lines, lambda line: _strip_line_ending(line) != ""), True
    )
    block_starts = F.sequence(F.lit(1), F.size(lines), F.lit(_RECORDS_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice(lines, start, _RECORDS_PER_BLOCK)
    )

    def parse_record(line: Column, index: Column) -> Column:
        cells = F.slice(_split_cells(line), 1, F.size("header"))
        return F.struct((first_row_no + index).alias("row_no"), cells.alias("cells"))

    def is_data_row(row: Column) -> Column:
        return (row["row_no"] > F.col("header_no")) & (F.array_max(row["cells"]) != "")

    return (
        files.select(*file_columns, prevent_inlining(_csv_text(decoders)).alias("text"))
        .withColumn(
            "lines", prevent_inlining(F.regexp_extract_all("text", F.lit(_RECORD), 0))
        )
        .withColumn(
            "header_no",
            prevent_inlining(F.when(is_fully_parsed, header_no).cast("int")),
        )
        .withColumn(
            "header",
            prevent_inlining(_split_cells(F.get(lines, F.col("header_no") - 1))),
        )
        .select(
            *file_columns,
            "header",
            "header_no",
            F.posexplode_outer(F.when(F.col("header_no") > 0, blocks)).alias(
                "block_no", "lines"
            ),
        )
        .fillna({"block_no": 0})
        .repartition(
            files.sparkSession.sparkContext.defaultParallelism, "file_id", "block_no"
        )
        .withColumn(
            "records",
            F.coalesce(
                F.filter(F.transform(lines, parse_record), is_data_row), F.array()
            ),
        )
        .drop("lines", "header_no")
    )


def is_first_block() -> Column:
    """Return a predicate that is true only for the first block of each file."""
    return F.col("block_no") == 0


def has_extension(extension: str) -> Column:
    """Check whether ``file_name`` has the given extension, ignoring the file name's case."""
    return F.lower("file_name").endswith(f".{extension}")


def read_sheets(
    files: DataFrame,
    passthrough_columns: list[str],
    clean_headers: bool,
    decoders: Decoders = WORKBOOK_DECODERS,
) -> DataFrame:
    """Run ``decode_files`` and add a ``refusal`` reason: ``unreadable``, ``bad_header`` or null.

    A header is invalid if it has an empty or duplicate name, after optional cleaning.
    """
    blocks = decode_files(files, passthrough_columns, decoders)
    header = F.col("header")
    if clean_headers:
        blocks = blocks.withColumn("header", F.transform(header, clean_header))
    has_bad_header = F.array_contains(header, "") | (
        F.size(F.array_distinct(header)) < F.size(header)
    )
    rejection_reason = F.when(header.isNull(), "unreadable").when(
        has_bad_header, "bad_header"
    )
    return blocks.withColumn("refusal", rejection_reason)


def get_rejected_files(sheets: DataFrame, file_columns: list[str]) -> DataFrame:
    """Return one row per file rejected by ``read_sheets``, with the ``reason`` and its header."""
    rejected_df = sheets.filter(F.col("refusal").isNotNull())
    return rejected_df.select(
        *file_columns, F.col("refusal").alias("reason"), "header"
    ).distinct()


def explode_sheet_records(
    blocks: DataFrame, keep_empty_files: bool = False
) -> DataFrame:
    """Explode blocks into one row per data record, with its ``row_no`` and ``cells``.

    With ``keep_empty_files``, an empty file yields a row in which both are null.
    """
    records = blocks.select("*", F.inline_outer("records")).drop("records")
    return records if keep_empty_files else records.filter(F.col("row_no").isNotNull())


def column_position(name: Column | str) -> Column:
    """Return the zero-based index of ``name`` in ``header``; negative or null if it is absent."""
    return (F.array_position("header", name) - 1).cast("int")


def cell_at(position: Column) -> Column:
    """Return the cell at a ``column_position``; null if the column or the cell is missing."""
    return F.get("cells", position)


def labelled_cells(
    header: Column | str = "header", cells: Column | str = "cells"
) -> Column:
    """Format non-empty cells as ``header=value`` strings, sorted so column order does not matter."""
    pairs = F.zip_with(
        header,
        cells,
        lambda name, cell: F.when(cell != "", F.concat(name, F.lit("="), cell)),
    )
    return F.sort_array(F.array_compact(pairs)).alias("cells")
