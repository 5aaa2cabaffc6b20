"""Provide each block of documents with corpus-wide counts for only the n-grams it contains.

The full n-gram table grows with the corpus, so it cannot be broadcast, and joining it to one row
per token would shuffle many times the input size. Instead, each block pre-aggregates its keys and
sends them to range-partitioned buckets. Each bucket sums its requests and responds with the totals.
Keys are shuffled as compressed arrays, and responses contain no keys.

An all-to-all exchange between blocks and buckets would make the message count quadratic in corpus
size. Messages are therefore routed in hops, as in a butterfly all-reduce: each bucket aggregates a
bounded group of senders and forwards requests to the next hop, whose buckets cover narrower key
ranges. Even a hot key reaches a bucket at most once per sender in that group. Rows are assigned to
blocks by position, so duplicate documents do not cause skew either.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopflow.llm.arrays import distinct, lengths_to_offsets, run_start_mask
from stopflow.llm.frames import with_arrow_columns
from stopflow.scaling import with_row_position_hash

# Above this many blocks or buckets, each task processes several of them sequentially.
_MAX_TASKS = 1 << 17

_RESPONSE_SCHEMA = pa.schema(
    dict.fromkeys(["sender", "bucket", "kind"], pa.int32()) | {"counts": pa.binary()}
)
_REQUEST_SCHEMA = pa.schema(
    [*_RESPONSE_SCHEMA, ("keys", pa.binary()), ("bits", pa.int32())]
)


class ShuffleHop(NamedTuple):
    """A shuffle in which each group of ``n_ranges`` senders writes to one bucket per key range."""

    n_ranges: int
    n_buckets: int


@dataclass(frozen=True)
class BlockConfig:
    """The target text size per block and the maximum number of senders per bucket.

    Neither affects results. With the defaults, one hop handles 2 GB, two 1 TB and three 512 TB.
    """

    block_bytes: int = 4 << 20
    fan_in: int = 512

    def __post_init__(self):
        if self.block_bytes < 1 or self.fan_in < 2:
            raise ValueError("a block needs a byte, and a bucket two senders")

    def hops(self, n_blocks: int) -> list[ShuffleHop]:
        """Plan the fewest hops, with roughly equal fan-in, that route each key to one bucket."""
        n_hops = 1
        while self.fan_in**n_hops < n_blocks:
            n_hops += 1
        hops, n_groups, n_ranges = [], n_blocks, 1
        for n_remaining in range(n_hops, 0, -1):
            fan_in = min(math.ceil(n_groups ** (1 / n_remaining)), self.fan_in)
            n_groups = math.ceil(n_groups / fan_in)
            n_ranges = n_ranges * fan_in
            hops.append(ShuffleHop(n_ranges, n_groups * n_ranges))
        return hops


@dataclass(frozen=True)
class Tally:
    """A block's sorted distinct ``bits``-bit keys, their counts, and each input's key index."""

    keys: np.ndarray
    counts: np.ndarray
    key_of: np.ndarray
    bits: int

    @classmethod
    def of(cls, hashes: np.ndarray, weights: np.ndarray | None, bits: int) -> "Tally":
        """Count 64-bit hashes, grouped by their leading ``bits`` bits."""
        keys, inverse = distinct(hashes >> np.uint64(64 - bits))
        return cls(keys, np.bincount(inverse, weights).astype(np.uint64), inverse, bits)


@dataclass(frozen=True)
class CorpusCounts:
    """The corpus-wide count of every input hash, for each of a block's tallies.

    If totals were requested, ``n_keys`` is the number of keys with a nonzero count across the
    first tallies of all blocks, and ``total`` is the sum of those counts.
    """

    counts: list[np.ndarray]
    n_keys: int | None
    total: int | None


def compress_ints(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress 64-bit integers, writing each significant byte plane separately."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    stream = compressor.compressobj(size=width * len(values))
    parts = [bytes([width])]
    for plane in (
        values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]
    ):
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def decompress_ints(
    payload: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    """Decompress integers written by ``compress_ints``."""
    planes = np.frombuffer(decompressor.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def _build_requests(
    sender: int, tallies: Iterable[tuple[int, Tally]], hop: ShuffleHop
) -> pa.Table:
    """Partition each kind's tally by key range into one request per non-empty bucket."""
    compressor = zstandard.ZstdCompressor(level=1)
    messages = []
    first_bucket = sender - sender % hop.n_ranges
    for kind, tally in tallies:
        range_ids = tally.keys // np.uint64(
            min(2**tally.bits // hop.n_ranges + 1, 2**64 - 1)
        )
        starts = np.flatnonzero(run_start_mask(range_ids)).tolist()
        deltas = np.diff(tally.keys, prepend=np.uint64(0))
        deltas[starts] = tally.keys[starts]
        messages += (
            {
                "sender": sender,
                "bucket": first_bucket + int(range_ids[start]),
                "kind": kind,
                "counts": compress_ints(tally.counts[start:end], compressor),
                "keys": compress_ints(deltas[start:end], compressor),
                "bits": tally.bits,
            }
            for start, end in pairwise([*starts, len(deltas)])
        )
    return pa.Table.from_pylist(messages, _REQUEST_SCHEMA)


def _split_by_kind(messages: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    kinds = messages["kind"].to_numpy()
    return (
        (kind, messages.filter(kinds == kind)) for kind in np.unique(kinds).tolist()
    )


def _sum_requests(requests: pa.Table) -> tuple[Tally, np.ndarray]:
    """Aggregate requests of one kind. Return the tally and each request's offset in its input."""
    decompressor = zstandard.ZstdDecompressor()
    keys = [
        decompress_ints(deltas, decompressor).cumsum()
        for deltas in requests["keys"].to_pylist()
    ]
    counts = [
        decompress_ints(payload, decompressor)
        for payload in requests["counts"].to_pylist()
    ]
    tally = Tally.of(np.concatenate(keys), np.concatenate(counts), 64)
    return replace(tally, bits=requests["bits"][0].as_py()), lengths_to_offsets(
        list(map(len, keys))
    )


def _counts_from_responses(kind: int, tally: Tally, responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each tally input, from the responses to its requests."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = responses.filter(responses["kind"].to_numpy() == kind).sort_by("bucket")[
        "counts"
    ]
    parts = [decompress_ints(payload, decompressor) for payload in payloads.to_pylist()]
    sums = np.concatenate([np.zeros(0, np.uint64), *parts])
    if len(sums) != len(tally.keys):
        raise RuntimeError(
            "a block changed between its two readings; store the input first"
        )
    return sums.view(np.int64)[tally.key_of]


def _build_responses(requests: pa.Table, from_next_hop: pa.Table | None) -> pa.Table:
    """Build a bucket's responses from the next hop's counts, or its own sums in the last hop."""
    compressor = zstandard.ZstdCompressor(level=1)
    responses = []
    for kind, group in _split_by_kind(requests):
        tally, offsets = _sum_requests(group)
        if from_next_hop is None:
            sums = tally.counts[tally.key_of]
        else:
            sums = _counts_from_responses(kind, tally, from_next_hop)
        payloads = pa.array(
            [compress_ints(part, compressor) for part in np.split(sums, offsets[1:-1])]
        )
        responses.append(
            group.select(["sender", "bucket", "kind"]).append_column("counts", payloads)
        )
    return pa.concat_tables(responses)


def _compute_subtotals(requests: pa.Table) -> pa.Table:
    first_kind = requests.filter(requests["kind"].to_numpy() == 0)
    counts = _sum_requests(first_kind)[0].counts if len(first_kind) else np.zeros(0)
    return pa.table(
        {"n_keys": [int(np.count_nonzero(counts))], "total": [int(counts.sum())]}
    )


def _build_corpus_counts(tallies: list[Tally], responses: pa.Table) -> CorpusCounts:
    counts = [
        _counts_from_responses(kind, tally, responses)
        for kind, tally in enumerate(tallies)
    ]
    totals = next(iter(responses[:1].to_pylist()), {})
    return CorpusCounts(counts, totals.get("n_keys"), totals.get("total"))


def _repartition_and_group(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    return df.repartitionById(min(n_groups, _MAX_TASKS), id_col).groupBy(id_col)


def _exchange_counts(
    requests: DataFrame, hops: list[ShuffleHop]
) -> tuple[DataFrame, GroupedData]:
    """Return the responses to the first hop's requests, and the buckets of the last hop."""
    hop, *next_hops = hops
    buckets = _repartition_and_group(requests, "bucket", hop.n_buckets)
    schema = from_arrow_schema(_RESPONSE_SCHEMA)
    if not next_hops:
        return (
            buckets.applyInArrow(lambda group: _build_responses(group, None), schema),
            buckets,
        )

    def forward_requests(bucket_requests: pa.Table) -> pa.Table:
        tallies = (
            (kind, _sum_requests(group)[0])
            for kind, group in _split_by_kind(bucket_requests)
        )
        return _build_requests(
            bucket_requests["bucket"][0].as_py(), tallies, next_hops[0]
        )

    responses, final_buckets = _exchange_counts(
        buckets.applyInArrow(forward_requests, from_arrow_schema(_REQUEST_SCHEMA)),
        next_hops,
    )
    cogrouped = buckets.cogroup(
        _repartition_and_group(responses, "sender", hop.n_buckets)
    )
    return cogrouped.applyInArrow(_build_responses, schema), final_buckets


def _compress_texts(texts: pa.Array) -> list[list]:
    """Compress texts with Zstandard, which shrinks prose far more than the fast shuffle codec."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return [[compress(text or b"") for text in texts.cast(pa.binary()).to_pylist()]]


def _decompress_texts(rows: pa.Table) -> pa.Table:
    texts = map(zstandard.ZstdDecompressor().decompress, rows["text"].to_pylist())
    return rows.drop_columns("text").append_column(
        "text", pa.array(texts, pa.binary()).view(pa.string())
    )


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the corpus size as total text bytes plus a fixed per-row overhead."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 32)).first()[0]
        or 1
    )


def apply_with_corpus_counts[T](
    docs: DataFrame,
    n_bytes: int,
    parse: Callable[[pa.Table], tuple[T, list[Tally]]],
    finalize: Callable[[pa.Table, T, CorpusCounts], pa.Table],
    schema: str,
    with_totals: bool = False,
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Call ``finalize`` on each block of ``docs`` (``n_bytes`` in total) with its corpus counts.

    ``parse`` receives a block, with null ``text`` replaced by an empty string, and returns the
    state that ``finalize`` needs and the block's tallies. It runs twice because recomputing is
    cheaper than persisting its result, and its keys must not depend on row order.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / blocking.block_bytes), n_cores)
    hops = blocking.hops(n_blocks)
    compressed_df = with_arrow_columns(docs, "text binary", _compress_texts)
    hashed_df = with_row_position_hash(
        compressed_df, "block", F.xxhash64(*docs.columns)
    )
    assigned_df = hashed_df.withColumn(
        "block", F.pmod("block", F.lit(n_blocks)).cast("int")
    )
    blocks = _repartition_and_group(assigned_df, "block", n_blocks)

    def request_counts(rows: pa.Table) -> pa.Table:
        tallies = parse(_decompress_texts(rows))[1]
        return _build_requests(rows["block"][0].as_py(), enumerate(tallies), hops[0])

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        parsed, tallies = parse(_decompress_texts(rows))
        return finalize(rows, parsed, _build_corpus_counts(tallies, responses))

    responses, final_buckets = _exchange_counts(
        blocks.applyInArrow(request_counts, from_arrow_schema(_REQUEST_SCHEMA)), hops
    )
    if with_totals:
        subtotals = final_buckets.applyInArrow(
            _compute_subtotals, "n_keys long, total long"
        )
        totals = subtotals.agg(
            F.struct(*(F.sum(name).alias(name) for name in subtotals.columns))
        )
        responses = responses.withColumn("sums", totals.scalar()).select(
            *responses.columns, "sums.*"
        )
    return blocks.cogroup(
        _repartition_and_group(responses, "sender", n_blocks)
    ).applyInArrow(finalize_block, schema)
