"""Pack documents into training sequences by solving a cutting-stock problem.

Only documents longer than a sequence are split. Spark aggregates the pieces into a length
histogram, column generation turns that into packing patterns, and each piece is assigned to a
sequence by its rank among pieces of the same length. The plan's size is bounded by the sequence
length, regardless of corpus size.
"""

import math
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stopflow.llm.arrays import (
    NON_SPACE,
    WordCache,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    split_words,
)
from stopflow.llm.cutting_stock import Pattern, plan_bins
from stopflow.llm.frames import SLICE_BYTES, broadcast_factory
from stopflow.scaling import ROWS_PER_TASK, summary, with_salt
from stopflow.storage import materialize

_ID_BYTES = 4
_TEXTS_PER_CALL = 512

# Sample text to check whether a tokenizer ignores whitespace and encodes each word independently.
_PROBE = "It's  a\ttest,\r\nNo. 42 \v(of\fwords) été \n"


class _Encoder:
    """Encodes texts as token IDs, caching by word when that produces the same IDs."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encoded_text, *encoded_words = self._encode(
            pa.array([_PROBE, *_PROBE.split()])
        ).to_pylist()
        self._memo = (
            WordCache(self._encode) if encoded_text == b"".join(encoded_words) else None
        )

    def _encode(self, texts: pa.Array) -> pa.BinaryArray:
        ids, offsets = array("I"), array("q", [0])
        strings = texts.cast(pa.string()).fill_null("").to_numpy(zero_copy_only=False)
        for batch in batched(strings, _TEXTS_PER_CALL):
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoded.ids)
                offsets.append(len(ids) * _ID_BYTES)
        return to_binary_array(np.asarray(offsets), np.asarray(ids))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        if self._memo:
            words = split_words(texts, NON_SPACE)
            data, offsets = get_bytes_and_offsets(
                self._memo(words.vocabulary).take(words.ids)
            )
            offsets = offsets[words.text_offsets]
        else:
            data, offsets = get_bytes_and_offsets(self._encode(texts))
        return data.view(np.uint32), offsets // _ID_BYTES


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split every ``sequence_length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text yields one piece containing only the EOS token. Duplicate
    rows and rows with a null ``doc_id`` each produce their own pieces, other columns are ignored,
    and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = broadcast_factory(
        docs.sparkSession, partial(_Encoder, tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
                ids, offsets = get_encoder()(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], eos_id)
                doc_tokens = np.diff(offsets) + 1
                n_pieces = -(-doc_tokens // sequence_length)
                doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
                start = (
                    concat_ranges(np.zeros_like(n_pieces), n_pieces) * sequence_length
                )
                length = np.minimum(doc_tokens[doc_indices] - start, sequence_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": to_binary_array(
                            lengths_to_offsets(length) * _ID_BYTES,
                            ids.astype("<u4", copy=False),
                        ),
                    }
                )

    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    return input_df.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _iter_sequence_quotas(plan: dict[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield each pattern's sizes with their rank range, first sequence and pieces per sequence."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.items()):
        for size, count in pattern:
            first_rank = next_rank[size]
            next_rank[size] += count * n_sequences
            yield size, first_rank, next_rank[size], first_sequence, count
        first_sequence += n_sequences


def _rank_within_size(items: DataFrame, n_salts: int) -> DataFrame:
    """Rank pieces from 0 within each ``size``, salting so no task has to sort an entire group."""
    n_content_salts = F.ceil(F.col("count") / ROWS_PER_TASK)
    salted_by_content = with_salt(
        items, items.groupBy("content").count(), ["content"], n_content_salts
    )
    salted = salted_by_content.withColumn(
        "salt", F.pmod(F.xxhash64("content", "salt"), F.lit(n_salts))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("salt")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("size", "salt")
        .count()
        .select("size", "salt", rank_offset.alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("size", "salt").orderBy("piece")
    )
    joined = salted.join(summary(bucket_offsets), ["size", "salt"])
    return joined.select(
        "piece", "size", (F.col("earlier") + local_rank - 1).alias("rank")
    )


def pack_pieces(
    pieces: DataFrame, sequence_length: int = 4096, n_sizes: int = 256
) -> DataFrame:
    """Pack pieces by ``length``, adding ``sequence_id`` and ``offset``, both contiguous from 0.

    For planning, lengths are rounded up into ``n_sizes`` equal-width buckets, so each piece adds
    half a bucket width of padding on average. Raises ``ValueError`` if a length is null, negative
    or greater than ``sequence_length``. Duplicate pieces are all packed. Ties are broken by a hash
    and then by column values, so the result is independent of partitioning unless a piece has more
    than ``ROWS_PER_TASK`` copies. Other columns pass through unless overwritten by an output
    column, and empty input produces empty output.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    n_sizes = min(n_sizes, sequence_length)
    size_bucket = F.greatest(
        F.ceil(F.col("length") * n_sizes / sequence_length), F.lit(1)
    )
    size = F.when(F.col("length").between(0, sequence_length), size_bucket)
    bucketed = pieces.select(F.struct("*").alias("piece"), size.alias("size"))
    items = materialize(bucketed.withColumn("content", F.xxhash64("piece")), "pieces")
    histogram = dict(items.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 0 to {sequence_length}")

    columns = "planned_size", "first_rank", "end_rank", "first_sequence", "per_sequence"
    rows = np.array(
        list(_iter_sequence_quotas(plan_bins(histogram, n_sizes))), np.int64
    ).reshape(-1, len(columns))
    quotas = spark.createDataFrame(pa.table(list(rows.T), columns))
    n_salts = math.ceil(max(histogram.values(), default=0) / ROWS_PER_TASK)
    ranked = _rank_within_size(
        items, max(n_salts, 4 * spark.sparkContext.defaultParallelism)
    )
    join_condition = F.expr(
        "size = planned_size AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (
        ranked.join(F.broadcast(quotas), join_condition)
        .withColumn("sequence_id", sequence_id)
        .withColumn(
            "offset",
            F.sum("piece.length").over(sequence_window) - F.col("piece.length"),
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens`` and piece ``boundaries``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        F.rpad(ids, sequence_length * _ID_BYTES, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
    )
