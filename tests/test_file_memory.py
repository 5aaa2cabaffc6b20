"""Test that Python memory stays bounded regardless of files per task. All files are synthetic."""

import io
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq

from stopflow import arrow_files
from stopflow.sources.sheets import CONVERTED_WORKBOOK_DECODERS


def test_files_are_batched_lazily():
    files = [None, b"", *(bytes([n]) * 400_000 for n in range(20))]
    file_iter = iter(files)
    batches = arrow_files.iter_array_batches(file_iter, pa.binary())
    assert next(batches).to_pylist() == files[:5] and next(file_iter) == files[5]
    assert pa.chunked_array(batches).to_pylist() == files[6:]


def test_parquet_writer_limits_row_group_size(tmp_path):
    batch = pa.record_batch({"text": ["x" * 1024] * 1024})
    arrow_files.write_parquet_file(
        tmp_path.as_uri(), "rows.parquet", batch.schema, [batch] * 40
    )
    metadata = pq.read_metadata(tmp_path / "rows.parquet")
    assert (metadata.num_rows, metadata.num_row_groups) == (40 * 1024, 3)


def test_converted_workbook_is_read_in_batches():
    row_numbers = range(2, 60_002)
    buffer = io.BytesIO()
    pq.write_table(
        pa.table({"row": row_numbers, "Stop": [f"Stop {n}" for n in row_numbers]}),
        buffer,
    )
    records = CONVERTED_WORKBOOK_DECODERS["parquet"](buffer.getvalue())
    assert next(records) == (1, ["Stop"])
    tracemalloc.start()
    n_matching = sum(
        record == (n, [f"Stop {n}"]) for n, record in zip(row_numbers, records)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_matching == len(row_numbers) and peak_bytes < 2 << 20
