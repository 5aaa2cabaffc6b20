"""An exact edit-distance join that avoids comparing all pairs.

Each known name is split into ``2k`` segments. Up to ``k`` edits leave at least ``k`` segments
intact, each shifted by a few positions, so half of the name appears in any misspelling. Joining on
a hash of that half finds every match (the pigeonhole filter of Pass-Join, Li et al., 2011, with
more segments), and a common word such as "Station" is too short to become a hot join key.
"""

from itertools import accumulate, combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.scaling import hint_sort_merge


def _enumerate_alignments(max_edits: int) -> list[tuple[int, ...]]:
    """List every possible alignment as its length change, intact segments and their shifts."""
    segments = range(2 * max_edits)
    alignments = set()
    for n_edits in range(max_edits + 1):
        for edits in combinations_with_replacement(
            product(segments, (-1, 0, 1)), n_edits
        ):
            length_deltas = [
                sum(delta for edited, delta in edits if edited == segment)
                for segment in segments
            ]
            shifts = list(accumulate(length_deltas))
            intact = sorted(set(segments) - {edited for edited, _ in edits})[:max_edits]
            alignments.add(
                (shifts[-1], *intact, *(shifts[segment] for segment in intact))
            )
    return sorted(alignments)


def _explode_signatures(
    names: DataFrame,
    name_col: str,
    join_keys: list[str],
    alignments: list[tuple],
    max_edits: int,
) -> DataFrame:
    """Explode each name to one row per alignment, with the corresponding ``signature`` hash."""
    alignments_sql = ", ".join(f"array{alignment}" for alignment in alignments)
    alignment = F.col("alignment")
    known_length = F.col("length") - alignment[0]
    hash_inputs = []
    for index in range(1, max_edits + 1):
        segment, shift = alignment[index], alignment[index + max_edits]
        start, end = (
            (known_length * bound / (2 * max_edits)).cast("int")
            for bound in (segment, segment + 1)
        )
        hash_inputs += [segment, F.substr(name_col, start + shift + 1, end - start)]
    return (
        names.withColumn("length", F.length(name_col))
        .withColumn("alignment", F.explode(F.expr(f"array({alignments_sql})")))
        .select(
            *names.columns,
            F.xxhash64(*join_keys, known_length, *hash_inputs).alias("signature"),
        )
    )


def join_by_edit_distance(
    written_names: DataFrame,
    known_names: DataFrame,
    join_keys: list[str],
    max_edits: int,
) -> DataFrame:
    """Join ``written_name`` to ``known_name`` where the edit distance is at most ``max_edits``.

    Rows must also match on ``join_keys``, and both inputs must be unique on their name and those
    keys. Other columns are kept, and ``n_edits`` is added.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    unshifted = [
        (0, *intact, *[0] * max_edits)
        for intact in combinations(range(2 * max_edits), max_edits)
    ]
    probes = _explode_signatures(
        written_names,
        "written_name",
        join_keys,
        _enumerate_alignments(max_edits),
        max_edits,
    )
    index = _explode_signatures(
        known_names, "known_name", join_keys, unshifted, max_edits
    )
    return (
        probes.join(hint_sort_merge(index), ["signature", *join_keys])
        .withColumn("n_edits", F.levenshtein("written_name", "known_name", max_edits))
        .filter(F.col("n_edits") >= 0)
        .drop("signature")
        .distinct()
    )
