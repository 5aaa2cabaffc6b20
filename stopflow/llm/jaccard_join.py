"""An exact Jaccard self-join on word shingles, by T-occurrence search in sharded inverted indexes.

1. Count every shingle across the corpus. Documents with too few shared shingles cannot match and
   are pruned immediately, which covers most of them. Deduplicate identical sets into one *node*.
2. Apply prefix filtering: matching sets must overlap in their rarest shingles, their *prefixes*.
   Assign each node a home shard by its *pivot*, the most central node sharing a prefix shingle with
   it. Large pivot groups are split across several shards.
3. Self-join each shard, including a copy of its pivot. This alone connects a group of
   near-duplicates of any size, with one edge per member.
4. For each prefix shingle, the nodes outside its largest component probe the other shards that
   contain it. No match is missed, and pairs within a component are never enumerated.

Aggregates are materialized before they are joined back, so Spark can split skewed join partitions.
Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.llm.arrays import (
    NON_SPACE,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)
from stopflow.llm.block_counts import (
    CorpusCounts,
    Tally,
    apply_with_corpus_counts,
    estimate_corpus_bytes,
)
from stopflow.llm.divide_skip import SetShard
from stopflow.operators.graph import connected_components
from stopflow.scaling import hint_sort_merge
from stopflow.storage import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length, Jaccard threshold and the target index size for each search task."""

    words_per_shingle: int = 5
    threshold: Fraction = Fraction(80, 100)
    sets_per_shard: int = 512
    shingles_per_shard: int = 1 << 20

    def __post_init__(self):
        if self.words_per_shingle < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )

    def n_parts(self) -> Column:
        """Return an aggregate expression for the number of shards a group of sets needs."""
        load = F.greatest(
            F.col("size") / self.shingles_per_shard, F.lit(1 / self.sets_per_shard)
        )
        return F.ceil(F.sum(load.cast("decimal(28, 9)"))).cast("long").alias("n_parts")


def _build_shingle_sets(
    n_words: int, key_bits: int, rows: pa.Table
) -> tuple[tuple, list[Tally]]:
    """Return each text's sorted distinct shingle hashes as (hashes, offsets), plus their tally."""
    words = split_words(pc.ascii_lower(rows["text"]), NON_SPACE)
    ends = np.repeat(words.text_offsets[1:], n_words)
    padded = np.insert(words.distinct_hashes()[words.ids], ends, 0)
    hashes = padded[:-n_words]
    for shift in range(1, n_words):
        hashes = combine_hashes(hashes, padded[shift : shift - n_words])
    counts = np.minimum(words.per_text, np.maximum(words.per_text - n_words + 1, 1))
    hashes = hashes[
        concat_ranges(words.text_offsets[:-1] + n_words * np.arange(len(rows)), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    hashes = hashes[distinct_mask]
    return (hashes, lengths_to_offsets(distinct_mask)[offsets]), [
        Tally.of(hashes, None, key_bits)
    ]


_LINKABLE = pa.struct(
    {
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "centrality": pa.float64(),
        "prefix_frequency": pa.int64(),
    }
)


def _summarize_shingle_sets(
    threshold: Fraction, rows: pa.Table, sets: tuple, corpus: CorpusCounts
) -> pa.Table:
    """Return each set's size and, for match candidates, the ``shared`` shingles, rarest first.

    Shingles are counted by truncated hash. A collision only inflates a count, equally in every
    block, which may delay pruning a set but cannot change the result.
    """
    (hashes, offsets), frequencies = sets, corpus.counts[0]
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    linkable = [None] * len(rows)
    for row in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
        row_hashes, counts = (
            values[offsets[row] : offsets[row + 1]] for values in (hashes, frequencies)
        )
        order = counts.argsort(kind="stable")
        linkable[row] = (
            xxhash.xxh3_128_digest(row_hashes.data),
            row_hashes[order[-n_shared[row] :]].view(np.int64),
            np.log(counts).sum(),
            counts[order[-min_overlap[row]]],
        )
    summaries = rows.select(["doc_id", "text_hash"]).append_column(
        "size", pa.array(sizes)
    )
    return summaries.append_column("linkable", pa.array(linkable, _LINKABLE))


def _doc_id_sort_key() -> Column:
    """Return a sort key that orders rows by ID, with nulls last."""
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")


def _build_sets_and_nodes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return one set summary per document, and one numbered ``node`` per distinct candidate set."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    n_bytes = estimate_corpus_bytes(rows)
    summaries = apply_with_corpus_counts(
        rows,
        n_bytes,
        partial(
            _build_shingle_sets,
            similarity.words_per_shingle,
            min(n_bytes.bit_length() + 6, 64),
        ),
        partial(_summarize_shingle_sets, similarity.threshold),
        "doc_id long, text_hash long, size long, linkable struct<digest: binary, "
        "shared: array<long>, centrality: double, prefix_frequency: long>",
    )
    sets = materialize(
        summaries.select("doc_id", "text_hash", "size", "linkable.*"), "sets"
    )
    distinct_sets = (
        sets.filter(F.col("digest").isNotNull())
        .groupBy("digest", "size", "prefix_frequency")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(_doc_id_sort_key()).alias("first"),
            F.max("centrality").alias("centrality"),
            F.any_value("shared").alias("shared"),
        )
    )
    shared_if_candidate = F.when(
        F.col("prefix_frequency") > F.col("n_copies"), F.col("shared")
    )
    nodes = distinct_sets.withColumns(
        {"node": F.monotonically_increasing_id(), "shared": shared_if_candidate}
    )
    return sets, materialize(nodes, "nodes")


def _find_shared_prefixes(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix shingles shared by at least two nodes, each with its most central node.

    ``max_partner`` is the largest set size that can match the node if they share no rarer shingle.
    """
    num, denom = threshold.as_integer_ratio()
    min_overlap = F.expr(f"(size * {num} + {denom - 1}) div {denom}")
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
    postings = nodes.filter(F.col("shared").isNotNull()).select(
        "node",
        "size",
        F.struct("centrality", "node").alias("standing"),
        F.size("shared").cast("long").alias("n_shared"),
        F.posexplode(prefix).alias("place", "shingle"),
    )
    leaders = postings.groupBy("shingle").agg(
        F.max("standing").alias("leader"), F.count("*").alias("n")
    )
    max_partner = F.expr(f"(n_shared - place) * {num + denom} div {num} - size")
    shared_postings = postings.join(
        hint_sort_merge(materialize(leaders.filter("n > 1"), "leaders")), "shingle"
    )
    return shared_postings.select(
        "shingle", "node", "size", "leader", max_partner.alias("max_partner")
    )


def _assign_home_shards(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    node_pivots = prefixes.groupBy("node", "size").agg(
        F.max("leader")["node"].alias("pivot")
    )
    shard_counts = node_pivots.groupBy("pivot").agg(similarity.n_parts())
    shard = F.xxhash64("pivot", F.pmod(F.xxhash64("node"), "n_parts"))
    return node_pivots.join(materialize(shard_counts, "followings"), "pivot").select(
        "node", "pivot", shard.alias("shard")
    )


def _search_shard(threshold: Fraction, every_link: bool, rows: pa.Table) -> pa.Table:
    """Probe a shard's ``indexed`` rows with its ``asking`` rows, skipping pairs with equal labels.

    If ``every_link`` is true, return every matching pair with its overlap. Otherwise, merge labels
    as matches are found, and return each merged label ``a`` with the label ``b`` of the most central
    row in its component.
    """
    rows = rows.sort_by(
        [(name, "descending") for name in ("indexed", "centrality", "node")]
    )
    n_indexed = pc.sum(rows["indexed"]).as_py()
    labels = rows["label"].to_numpy()
    shard = SetShard(
        rows["size"].to_numpy(), rows["shared"].combine_chunks(), n_indexed, threshold
    )
    _, first_rows, groups = np.unique(labels, return_index=True, return_inverse=True)
    roots, edges = first_rows[groups], []
    for query in np.flatnonzero(rows["asking"].to_numpy()):
        candidate_mask = bytearray(
            shard.within_reach(query) & (roots[:n_indexed] != roots[query])
        )
        for match_idx, overlap in shard.search(query, candidate_mask):
            if every_link:
                edges.append((labels[query], labels[match_idx], overlap))
            else:
                merged_mask = (roots == roots[query]) | (roots == roots[match_idx])
                roots[merged_mask] = min(roots[query], roots[match_idx])
                np.frombuffer(candidate_mask, bool)[merged_mask[:n_indexed]] = False
    edges += [
        (labels[row], labels[roots[row]], 0) for row in first_rows if roots[row] != row
    ]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T), ["a", "b", "overlap"]
    )


def _run_search_tasks(
    tasks: DataFrame, nodes: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    sets = nodes.filter(F.col("shared").isNotNull()).select(
        "node", "size", "centrality", "shared"
    )

    def search(rows: pa.Table) -> pa.Table:
        return _search_shard(threshold, every_link, rows)

    grouped = tasks.join(hint_sort_merge(sets), "node").groupBy("task")
    return grouped.applyInArrow(search, "a long, b long, overlap long")


def _build_home_shard_tasks(home_shards: DataFrame) -> DataFrame:
    members = home_shards.select(
        F.explode(F.array("node", "pivot")).alias("node"), "shard"
    ).distinct()
    return members.selectExpr(
        "node", "node AS label", "shard AS task", "true AS indexed", "true AS asking"
    )


def _find_cross_shard_probes(prefixes: DataFrame, home_shards: DataFrame) -> DataFrame:
    """Return the shards in which each node may match a node with a different ``label``.

    If two labels share a shingle, at least one is not its most common label, so nodes with the most
    common label do not need to probe.
    """
    postings = materialize(
        prefixes.drop("leader").join(home_shards.drop("pivot"), "node"), "holders"
    )
    label_counts = postings.groupBy("shingle", "label").count()
    most_common_labels = label_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "label"))["label"].alias("usual")
    )
    shard_stats = postings.groupBy("shingle", F.col("shard").alias("host")).agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
        F.min("size").alias("min_size"),
        F.max("max_partner").alias("max_visitor"),
    )
    return (
        postings.join(materialize(most_common_labels, "usual-labels"), "shingle")
        .filter(F.col("label") != F.col("usual"))
        .hint("rebalance")
        .join(hint_sort_merge(shard_stats), "shingle")
        .filter(
            "NOT label <=> only_label AND min_size <= max_partner AND size <= max_visitor"
        )
        .select("node", "size", "label", "shard", "host")
        .distinct()
    )


def _build_cross_shard_tasks(
    probes: DataFrame, home_shards: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Salt the probes into shard-sized tasks and replicate the target shard into each task."""
    probes = materialize(probes, "visits")
    task_counts = materialize(probes.groupBy("host").agg(similarity.n_parts()), "hosts")
    probe_rows = probes.join(task_counts, "host").withColumns(
        {"part": F.pmod(F.xxhash64("node", "host"), "n_parts"), "asking": F.lit(True)}
    )
    indexed_rows = (
        home_shards.withColumnRenamed("shard", "host")
        .join(task_counts, "host")
        .withColumns(
            {
                "part": F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)),
                "asking": F.lit(False),
            }
        )
    )
    columns = (
        "node",
        "label",
        "xxhash64(host, part) AS task",
        "NOT asking AS indexed",
        "asking",
    )
    return probe_rows.selectExpr(*columns).union(indexed_rows.selectExpr(*columns))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's set membership.

    A set is represented by its smallest ``doc_id``. Pairs are (``doc_a``, ``doc_b``, ``jaccard``),
    listed once each; membership is (``doc_id``, ``representative``) for every row. Edge cases are
    handled as in ``similarity_classes``; prefer that function when clusters contain thousands of
    near-duplicates.
    """
    sets, nodes = _build_sets_and_nodes(docs, similarity)
    prefixes = materialize(
        _find_shared_prefixes(nodes, similarity.threshold), "prefixes"
    )
    home_shards = materialize(
        _assign_home_shards(prefixes, similarity), "homes"
    ).withColumn("label", F.col("node"))
    tasks = _build_cross_shard_tasks(
        _find_cross_shard_probes(prefixes, home_shards), home_shards, similarity
    )
    edges = _run_search_tasks(tasks, nodes, similarity.threshold, every_link=True)
    edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "overlap"
    ).distinct()
    for side in "ab":
        node_attrs = nodes.select("node", "first", "size").toDF(
            side, f"first_{side}", f"size_{side}"
        )
        edges = edges.join(node_attrs, side)
    pairs = edges.selectExpr(
        "least(first_a, first_b).doc_id AS doc_a",
        "greatest(first_a, first_b).doc_id AS doc_b",
        "overlap / (size_a + size_b - overlap) AS jaccard",
    )
    members = _with_representative(sets, nodes.select("digest", "first"))
    return pairs, members.select(
        "doc_id", F.col("first.doc_id").alias("representative")
    )


def _with_representative(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Look up each row's representative (``first``) by digest. Pruned rows represent themselves."""
    columns = ["doc_id", "text_hash", "size"]
    is_pruned = F.col("digest").isNull()
    candidates = (
        sets.filter(~is_pruned)
        .join(representatives, "digest")
        .select(*columns, "first")
    )
    return (
        sets.filter(is_pruned)
        .select(*columns, _doc_id_sort_key().alias("first"))
        .union(candidates)
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sets, nodes = _build_sets_and_nodes(docs, similarity)
    search = partial(
        _run_search_tasks, nodes=nodes, threshold=similarity.threshold, every_link=False
    )
    prefixes = materialize(
        _find_shared_prefixes(nodes, similarity.threshold), "prefixes"
    )
    home_shards = materialize(_assign_home_shards(prefixes, similarity), "homes")
    local_edges = materialize(
        search(_build_home_shard_tasks(home_shards)).select("a", "b"), "home-links"
    )
    home_shards = home_shards.join(local_edges.toDF("node", "label"), "node", "left")
    home_shards = home_shards.withColumn("label", F.coalesce("label", "node"))
    probes = _find_cross_shard_probes(prefixes, home_shards).filter(
        F.col("host") != F.col("shard")
    )
    cross_shard_edges = search(
        _build_cross_shard_tasks(probes, home_shards, similarity)
    ).select("a", "b")

    components = nodes.select("digest", "node", "first").join(
        connected_components(local_edges.union(cross_shard_edges)), "node", "left"
    )
    components = materialize(
        components.withColumn("component", F.coalesce("component", "node")), "parts"
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    return _with_representative(
        sets,
        components.drop("first").join(
            materialize(representatives, "firsts"), "component"
        ),
    )


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest ID).

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle forms one
    shingle, and long texts are not truncated. A null, empty or blank text has no shingles and never
    matches. The threshold is inclusive. Every row is a separate document, even with a duplicate or
    null ID; ``component_id`` is null only if all IDs in the cluster are. Other columns are ignored,
    and empty input produces empty output.
    """
    clustered = _cluster_documents(docs, similarity)
    return clustered.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, preserving all columns.

    Rows with the same ID and text are deduplicated. Texts without words form singleton clusters.
    """
    clustered = _cluster_documents(docs, similarity)
    representatives = clustered.filter(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    keys = representatives.select(F.struct("doc_id", "text_hash").alias("key"))
    return (
        keyed_docs.join(hint_sort_merge(keys), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
