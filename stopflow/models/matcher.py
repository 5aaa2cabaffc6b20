"""Match reported stops to GTFS stops by name and position, training on stops whose IDs match.

Two things are learnt from the ``train`` stops: rewrite rules for words that agencies and feeds
spell differently, and feature weights for scoring candidates. Candidates come from an edit-distance
join on names and a distance join on positions. A stop's own ID is only ever used as a label.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stopflow.analysis.matching import get_most_frequent_positions
from stopflow.functions.columns import all_not_null
from stopflow.functions.geometry import is_in_region
from stopflow.functions.keys import STOP_KEYS, UNKNOWN_STOP, id_key, stop_key
from stopflow.functions.projection import position
from stopflow.functions.text import normalize_text, strip_stop_id
from stopflow.models.holdout import assign_split
from stopflow.operators.edit_distance import join_by_edit_distance
from stopflow.operators.feeds import STOP_DETAILS
from stopflow.operators.proximity import join_within_distance
from stopflow.scaling import spread, summary
from stopflow.storage import materialize

MAX_EDITS = 2
RADIUS_METRES = 100.0

FEATURES = ["same_name", "name_likeness", "nearness", "log_lookalikes"]

# Minimum number of supporting stops for a rewrite rule to be used.
_MIN_REWRITE_SUPPORT = 2


def _get_reported_stops(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each stop's most frequent ``name`` and ``position``, ``split`` and true feed name."""
    name = F.col("name")
    most_frequent = F.min(F.when(name.isNotNull(), F.struct(-F.col("count"), name)))[
        "name"
    ]
    ground_truth = feed.select("dataset_name", id_key(), "stop_id", "name").toDF(
        *STOP_KEYS, "true_id", "true_name"
    )
    split = F.when(F.col("true_id").isNull(), "unmatched").otherwise(
        assign_split("true_id")
    )
    return (
        counts.groupBy("dataset_name", "stop_id", "stop_name")
        .count()
        .withColumn("name", normalize_text(strip_stop_id("stop_name")))
        .groupBy("dataset_name", stop_key())
        .agg(
            most_frequent.alias("name"),
            (F.count(normalize_text("stop_name")) > 0).alias("is_named"),
        )
        .join(
            get_most_frequent_positions(counts).select(*STOP_KEYS, "position"),
            STOP_KEYS,
            "left",
        )
        .filter(
            (F.col("stop_key") != UNKNOWN_STOP)
            & (F.col("is_named") | all_not_null("position"))
        )
        .join(ground_truth, STOP_KEYS, "left")
        .join(
            summary(feed.select("dataset_name").distinct()), "dataset_name", "left_semi"
        )
        .withColumn("split", split)
    )


def learn_rewrites(train: DataFrame) -> DataFrame:
    """Learn rules mapping a reported ``word`` to its majority feed spelling, e.g. street to st."""
    reported_words, feed_words = (
        F.split(name, " ").alias(name) for name in ("name", "true_name")
    )
    mode = F.max(F.struct("count", "true_name"))
    return (
        train.filter(F.array_size(reported_words) == F.array_size(feed_words))
        .select(F.inline(F.arrays_zip(reported_words, feed_words)))
        .groupBy("name", "true_name")
        .count()
        .groupBy("name")
        .agg(
            mode["true_name"].alias("to"),
            mode["count"].alias("n"),
            F.sum("count").alias("of"),
        )
        .filter((F.col("name") != F.col("to")) & (2 * F.col("n") > F.col("of")))
        .filter(F.col("n") >= _MIN_REWRITE_SUPPORT)
        .select(F.col("name").alias("word"), "to")
    )


def rewrite_names(names: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with a word in ``rewrites``, and its ``rewritten`` form."""
    words = names.distinct().withColumn(
        "word", F.explode(F.array_distinct(F.split("name", " ")))
    )
    replacements = F.map_from_entries(F.collect_list(F.struct("word", "to"))).alias(
        "changes"
    )
    rewritten_words = F.transform(
        F.split("name", " "),
        lambda word: F.coalesce(F.try_element_at("changes", word), word),
    )
    affected_names = words.join(rewrites, "word").groupBy("name").agg(replacements)
    return affected_names.select(
        "name", F.array_join(rewritten_words, " ").alias("rewritten")
    )


def _deduplicate_feed_stops(feed: DataFrame, key_col: str) -> DataFrame:
    """Keep one candidate per dataset and ``key_col``, preferring one no train stop matches."""
    preferred_id = F.min(F.struct("is_claimed", "stop_id"))["stop_id"]
    grouped = feed.filter(all_not_null(key_col)).groupBy(key_col, "dataset_name")
    return grouped.agg(preferred_id.alias("candidate"), F.count("*").alias("n_alike"))


def _generate_candidates(stops: DataFrame, feed: DataFrame) -> DataFrame:
    """Generate candidate matches for each stop and compute their ``FEATURES``."""
    train = stops.filter(F.col("split") == "train")
    names = stops.select("name").union(feed.select("name"))
    rewritten_names = materialize(
        rewrite_names(names, learn_rewrites(train)), "rewritten-names"
    )
    name = F.coalesce("rewritten", "name")
    train_matches = train.select(
        "dataset_name", F.col("true_id").alias("stop_id"), "split"
    )
    feed = (
        feed.join(train_matches, ["dataset_name", "stop_id"], "left")
        .join(rewritten_names, "name", "left")
        .withColumns({"is_claimed": all_not_null("split"), "known_name": name})
    )
    named_stops = (
        stops.dropna(subset="name")
        .join(rewritten_names, "name", "left")
        .withColumn("written_name", name)
    )
    join_keys = ["dataset_name", "written_name"]
    distinct_names = (
        spread(named_stops, "written_name").select(*join_keys).dropna().distinct()
    )
    name_matches = join_by_edit_distance(
        distinct_names,
        _deduplicate_feed_stops(feed, "known_name"),
        ["dataset_name"],
        MAX_EDITS,
    )
    spatial_matches = join_within_distance(
        stops,
        _deduplicate_feed_stops(feed, "position"),
        RADIUS_METRES,
        ["dataset_name"],
    )
    n_edits = F.coalesce(F.min("n_edits"), F.lit(MAX_EDITS + 1))
    distance_m = F.coalesce(F.min("distance_m"), F.lit(RADIUS_METRES))
    return (
        named_stops.join(name_matches, join_keys)
        .unionByName(spatial_matches, allowMissingColumns=True)
        .groupBy(*STOP_KEYS, "split", "true_id", "candidate")
        .agg(
            (n_edits == 0).cast("double").alias("same_name"),
            (1 - n_edits / (MAX_EDITS + 1)).alias("name_likeness"),
            (1 - F.sqrt(distance_m / RADIUS_METRES)).alias("nearness"),
            F.log(F.min("n_alike")).alias("log_lookalikes"),
        )
    )


def _fit_log_odds(candidates: DataFrame) -> Column:
    """Fit the log odds of a match, falling back to an unweighted sum if a class is missing."""
    label = (F.col("candidate") == F.col("true_id")).cast("double").alias("label")
    examples = candidates.filter(F.col("split") == "train").select(label, *FEATURES)
    if examples.select("label").distinct().count() < 2:
        return F.col("name_likeness") + F.col("nearness") - F.col("log_lookalikes")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    return (
        sum(weight * F.col(name) for weight, name in zip(weights, FEATURES))
        + model.intercept
    )


def match_stops(counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict a match from ``select_feed_stops`` for every stop that has a name or a position."""
    match_cols = {
        "name": normalize_text("stop_name"),
        "position": F.when(is_in_region(), position()),
    }
    feed = materialize(feed.withColumns(match_cols).drop(*STOP_DETAILS), "feed")
    stops = materialize(_get_reported_stops(counts, feed), "stops")
    candidates = materialize(_generate_candidates(stops, feed), "candidates")

    probability = F.col("chance")
    predictions = (
        candidates.withColumn("chance", 1 / (1 + F.exp(-_fit_log_odds(candidates))))
        .groupBy(*STOP_KEYS)
        .agg(
            F.min(F.struct(-probability, "candidate"))["candidate"].alias(
                "predicted_stop_id"
            ),
            (F.max(probability) / F.greatest(F.sum(probability), F.lit(1.0))).alias(
                "confidence"
            ),
        )
    )
    return stops.select(*STOP_KEYS, "split").join(predictions, STOP_KEYS, "left")


def evaluate_matches(matches: DataFrame) -> Row:
    """Return the number of ``test`` stops and the ``share`` matched to their own ID (accuracy)."""
    is_correct = id_key("predicted_stop_id").eqNullSafe(F.col("stop_key"))
    test_matches = matches.filter(F.col("split") == "test")
    return test_matches.agg(
        F.count("*").alias("n_stops"), F.avg(is_correct.cast("int")).alias("share")
    ).first()
