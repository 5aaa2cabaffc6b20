"""Suggest standard fields for unmapped columns, using the mapped columns as training data.

Each column has two feature groups: the character trigrams of its header, and the patterns and
short words in its values. Each feature votes for the mapped fields in which it occurs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.text import clean_header
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.standardize import read_submitted_sheets
from stopflow.scaling import broadcast_if_small
from stopflow.schemas import MAPPED_FIELDS
from stopflow.sources.sheets import explode_sheet_records
from stopflow.storage import materialize

COLUMN_KEY = ["dataset_name", "name"]

# Pseudocount for each feature's occurrences in columns that map to no standard field.
_SMOOTHING = 0.05


def _get_declared_columns(datasets: DataFrame) -> DataFrame:
    """Return the ``field`` the manifest declares for each dataset and cleaned header ``name``."""

    def make_entry(header: Column, field: str) -> Column:
        return F.struct(clean_header(header).alias("name"), F.lit(field).alias("field"))

    mapped = F.array(
        *(make_entry(F.col("headers")[field], field) for field in MAPPED_FIELDS)
    )
    wide = F.transform("wide_headers", lambda header: make_entry(header, "ridership"))
    entries = F.coalesce(F.concat(mapped, wide), mapped)
    return datasets.select("dataset_name", F.inline(entries)).dropna()


def _value_feature(cell: Column) -> Column:
    """Keep short words and reduce other values to a pattern such as ``a a / a`` or ``-999.999``."""
    text = F.lower(F.trim(cell))
    pattern = F.regexp_replace(
        F.regexp_replace(text, r"\p{L}+", "a"), "[1-9]|(?<=[0-9.])0", "9"
    )
    collapsed_pattern = F.regexp_replace(pattern, r"(?<=9{4})9+|(?<=a a)(?: a)++", "")
    return F.when(text.rlike(r"^[\p{L} ]{1,10}\z"), text).otherwise(collapsed_pattern)


def _count_value_features(uploads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count value features per column and layout (set of headers) in a single pass."""
    sheets = read_submitted_sheets(uploads, datasets).select(
        "dataset_name", "header", "records"
    )
    values = F.coalesce("cells", F.array())
    cells = F.arrays_zip(F.col("header").alias("name"), values.alias("cell"))
    return (
        explode_sheet_records(
            sheets.withColumn("layout", F.xxhash64(F.array_sort("header"))), True
        )
        .select("dataset_name", "layout", F.inline(cells))
        .groupBy(*COLUMN_KEY, "layout", "cell")
        .count()
        .groupBy(*COLUMN_KEY, "layout", _value_feature(F.col("cell")).alias("clue"))
        .agg(F.sum("count").alias("n"))
    )


def _build_weighted_features(feature_counts: DataFrame) -> DataFrame:
    """Build each column's features, normalizing weights to sum to 0.5 per feature group."""
    padded = F.concat(F.lit("_"), "name", F.lit("_"))
    trigrams = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda start: F.substr(padded, start, F.lit(3)),
    )
    header_features = (
        feature_counts.select(*COLUMN_KEY)
        .distinct()
        .withColumn("clue", F.explode(trigrams))
    )
    value_features = feature_counts.filter(F.col("clue") != "").select(
        *COLUMN_KEY, "clue", "n", F.lit("values")
    )
    return (
        header_features.withColumns({"n": F.lit(1), "view": F.lit("header")})
        .union(value_features)
        .groupBy(*COLUMN_KEY, "view", "clue")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "weight",
            F.col("n") / F.sum("n").over(Window.partitionBy(*COLUMN_KEY, "view")) / 2,
        )
    )


def suggest_header_mapping(
    uploads: DataFrame, datasets: DataFrame, min_score: float = 0.25
) -> DataFrame:
    """Return the most likely field and its ``score`` (0 to 1), or nulls, for each unmapped column.

    A field is not suggested if it is already mapped in every file that contains the column.
    """
    feature_counts = materialize(
        _count_value_features(uploads, datasets), "value-clues"
    )
    declared = broadcast_if_small(_get_declared_columns(datasets), datasets)
    features = materialize(_build_weighted_features(feature_counts), "clues")
    feature_key = ["view", "clue"]
    support = F.col("seen")
    votes = (
        features.join(declared, COLUMN_KEY)
        .groupBy(*feature_key, "field")
        .agg(F.sum("weight").alias("seen"))
        .withColumn(
            "vote",
            support
            / (F.sum(support).over(Window.partitionBy(*feature_key)) + _SMOOTHING),
        )
    )

    layouts = (
        feature_counts.filter(F.col("name") != "")
        .select(*COLUMN_KEY, "layout")
        .distinct()
    )
    unmapped = layouts.join(declared, COLUMN_KEY, "left_anti")
    unmapped_columns = unmapped.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("n_layouts")
    )
    already_mapped = (
        unmapped.join(
            layouts.join(declared, COLUMN_KEY).drop("name"), ["dataset_name", "layout"]
        )
        .groupBy(*COLUMN_KEY, "field")
        .agg(F.count_distinct("layout").alias("n_layouts"))
    )
    best = F.max(F.struct("score", "field"))
    suggestions = (
        features.join(unmapped_columns, COLUMN_KEY)
        .join(votes, feature_key)
        .groupBy(*COLUMN_KEY, "field", "n_layouts")
        .agg(F.round(F.sum(F.col("weight") * F.col("vote")), 6).alias("score"))
        .join(already_mapped, [*COLUMN_KEY, "field", "n_layouts"], "left_anti")
        .filter(F.col("score") >= min_score)
        .groupBy(*COLUMN_KEY)
        .agg(best["field"].alias("suggested_field"), best["score"].alias("score"))
    )
    flagged_columns = attach_catalog(
        unmapped_columns, datasets, [F.lit(True).alias("is_listed")]
    ).fillna(False)
    return flagged_columns.join(suggestions, COLUMN_KEY, "left").select(
        "dataset_name",
        F.col("name").alias("header"),
        "is_listed",
        "suggested_field",
        "score",
    )
