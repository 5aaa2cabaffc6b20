"""Release pipeline stages that can run independently: standardize, enrich, average, publish."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopflow import schemas, storage
from stopflow.operators.averages import (
    AveragingRules,
    count_excluded_records,
    with_averaging_method,
)
from stopflow.operators.catalog import build_dataset_catalog
from stopflow.operators.checks import require_same_count, require_schema, require_unique
from stopflow.operators.enrich import (
    enrich_counts,
    enrich_stop_variants,
    enrich_stops,
    profile_preaggregated_variants,
)
from stopflow.operators.feeds import select_feed_stops
from stopflow.operators.release import prepare_release_inputs, build_release_rows
from stopflow.operators.standardize import (
    checked_records,
    build_long_table,
    build_quarantine,
)
from stopflow.session import run_concurrently
from stopflow.sinks.tabular import write_csv, write_indexed_catalog, write_parquet

# Names of the two release tables in the private and public folders.
PRIVATE_RELEASE = "stop_ridership"
PRIVATE_CATALOG = "dataset_catalog"
PUBLIC_RELEASE = "avg_daily_stop_ridership.csv"
PUBLIC_CATALOG = "ridership_datasets.csv"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_checked_records(
    validated: DataFrame, long_path: str, quarantine_path: str
) -> DataFrame:
    """Materialize ``validated``, write the long and quarantine tables, and return the long table."""
    validated = storage.materialize(validated, "checked")
    return run_concurrently(
        validated.sparkSession,
        partial(store, build_long_table(validated), long_path),
        partial(write_parquet, build_quarantine(validated), quarantine_path),
    )[0]


def standardize_stage(
    uploads: DataFrame, datasets: DataFrame, target: str
) -> DataFrame:
    """Standardize uploads into ``long`` and ``quarantine`` under ``target``; return ``long``."""
    validated = checked_records(uploads, datasets)
    return store_checked_records(validated, f"{target}/long", f"{target}/quarantine")


def enrich_stage(
    counts: DataFrame, datasets: DataFrame, gtfs_stops: DataFrame, target: str
) -> DataFrame:
    """Write the enriched ``stops`` and ``counts`` tables under ``target`` and return the stops."""
    stops = store(
        enrich_stops(counts, select_feed_stops(datasets, gtfs_stops)), f"{target}/stops"
    )
    enriched = store(enrich_counts(counts, stops), f"{target}/counts")
    require_same_count(counts, enriched, "enrichment")
    return stops


def report_left_out(reduced: DataFrame, datasets: DataFrame, folder: str) -> None:
    """Write the number of records excluded from the release, by dataset and reason."""
    write_csv(
        count_excluded_records(reduced, with_averaging_method(datasets)),
        f"{folder}/left_out.csv",
    )


def release_stage(
    counts: DataFrame,
    datasets: DataFrame,
    gtfs_stops: DataFrame,
    rules: AveragingRules,
    target: str,
) -> DataFrame:
    """Validate and return the ridership table, writing it and the exclusion report as CSV."""
    preaggregated, feed_stops = prepare_release_inputs(counts, datasets, gtfs_stops)

    def write_release(folder: str) -> DataFrame:
        rows = build_release_rows(preaggregated, datasets, feed_stops, rules).select(
            *schemas.RELEASE.names
        )
        release = storage.materialize(rows, "release")
        require_unique(release, "record_id")
        write_csv(release, f"{folder}/{PUBLIC_RELEASE}")
        return release

    with storage.replacing(counts.sparkSession, target) as staging_dir:
        write_report = partial(report_left_out, preaggregated, datasets, staging_dir)
        return run_concurrently(
            counts.sparkSession, partial(write_release, staging_dir), write_report
        )[0]


def catalog_stage(
    counts: DataFrame, datasets: DataFrame, gtfs_stops: DataFrame, target: str
) -> DataFrame:
    """Build and validate the dataset catalog, write it as CSV, and return it."""
    stops = enrich_stops(counts, select_feed_stops(datasets, gtfs_stops))
    catalog = storage.materialize(
        build_dataset_catalog(datasets, counts, stops), "catalog"
    )
    require_unique(catalog, "dataset_id")
    with storage.replacing(counts.sparkSession, target) as staging_dir:
        write_csv(catalog, f"{staging_dir}/{PUBLIC_CATALOG}")
    return catalog


def store_privately(release: DataFrame, catalog: DataFrame, private: str) -> None:
    """Write both release tables as Parquet to the private folder."""
    tables = {
        PRIVATE_RELEASE: release.select(*schemas.RELEASE.names),
        PRIVATE_CATALOG: catalog,
    }
    writes = (
        partial(write_parquet, df, f"{private}/{name}") for name, df in tables.items()
    )
    run_concurrently(release.sparkSession, *writes)


def private_stage(
    counts: DataFrame,
    datasets: DataFrame,
    gtfs_stops: DataFrame,
    rules: AveragingRules,
    private: str,
) -> None:
    """Write both release tables and the exclusion report to ``private`` from the same input."""
    preaggregated, feed_stops = prepare_release_inputs(counts, datasets, gtfs_stops)
    release = build_release_rows(preaggregated, datasets, feed_stops, rules)
    catalog = build_dataset_catalog(
        datasets,
        counts,
        enrich_stop_variants(profile_preaggregated_variants(preaggregated), feed_stops),
    )
    run_concurrently(
        counts.sparkSession,
        partial(store_privately, release, catalog, private),
        partial(report_left_out, preaggregated, datasets, private),
    )


def publish_stage(spark: SparkSession, private: str, public: str) -> None:
    """Validate and export both private tables as CSV, replacing the old release only on success."""
    release = spark.read.parquet(f"{private}/{PRIVATE_RELEASE}")
    catalog = spark.read.parquet(f"{private}/{PRIVATE_CATALOG}")
    require_schema(release, schemas.RELEASE)
    require_schema(catalog, schemas.CATALOG)
    run_concurrently(
        spark,
        partial(require_unique, release, "record_id"),
        partial(require_unique, catalog, "dataset_id"),
    )
    with storage.replacing(spark, public) as staging_dir:
        run_concurrently(
            spark,
            partial(write_csv, release, f"{staging_dir}/{PUBLIC_RELEASE}"),
            partial(write_indexed_catalog, catalog, f"{staging_dir}/{PUBLIC_CATALOG}"),
        )
