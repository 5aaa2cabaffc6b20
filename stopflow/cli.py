"""Command-line interface. Run with ``python -m stopflow <command>`` or through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopflow import schemas, storage
from stopflow.functions.projection import WGS84
from stopflow.operators.averages import AveragingRules
from stopflow.operators.catalog import with_settings
from stopflow.operators.feeds import select_feed_stops
from stopflow.operators.geo import GEOMETRY, from_wkt, points_from_lonlat, reproject
from stopflow.operators.standardize import snakecase_columns, union_agencies
from stopflow.plans import ingest, ledger, stages, updates
from stopflow.plans.collection import run_collection, run_incremental_collection
from stopflow.plans.layers import convert_layers
from stopflow.plans.typed_ingest import ingest_typed
from stopflow.registry import QUERIES
from stopflow.session import build_session
from stopflow.sinks.geojson import write_geojson
from stopflow.sinks.geoparquet import write_geoparquet
from stopflow.sinks.tabular import write_csv, write_parquet
from stopflow.sources import geojson, warehouse
from stopflow.sources.delimited import scan_csv
from stopflow.sources.landing import read_uploads, unpack_uploads
from stopflow.sources.tables import (
    read_counts,
    read_gtfs_stops,
    read_holidays,
    read_parquet,
)
from stopflow.streaming import counts, runner, submissions, taps

Arguments = argparse.Namespace


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.rsplit("=", 1)
    return key, value


# Shared option definitions. Each command declares its required and optional options by name.
_OPTIONS = {
    "source": dict(help="folder or table to read"),
    "target": dict(help="folder or table to write"),
    "data": dict(help="folder that holds the input tables as <name>.parquet"),
    "name": dict(help="name of the query, stream, layer or export"),
    "manifest": dict(
        help="Parquet table of what each agency declares about its dataset"
    ),
    "counts": dict(
        nargs="+", help="one or more Parquet long tables, which are stacked"
    ),
    "gtfs-stops": dict(help="Parquet table of GTFS stops"),
    "work": dict(help="folder for the outputs of the stages"),
    "log": dict(
        help="folder for the change log, the report of damaged files or a model's scores"
    ),
    "holidays": dict(help="Parquet table of holidays; none by default"),
    "daily-period": dict(choices=["window", "month", "fiscal_year"], default="window"),
    "missing-days-are-zero": dict(action="store_true"),
    "derive-ridership-from": dict(
        choices=["both", "boardings", "none"], default="both"
    ),
    "counted-through": dict(
        nargs="+",
        type=_assignment,
        metavar="DATASET=DATE",
        help="last day counted in unfinished totals",
    ),
    "aliases": dict(
        nargs="+",
        type=_assignment,
        metavar="DATASET=RULE",
        help="'name [id]' rows are: none, parts or copies",
    ),
    "types": dict(
        nargs="+",
        type=_assignment,
        metavar="COLUMN=TYPE",
        help="string, double or timestamp_ntz",
    ),
    "long-table": dict(help="stored long table that new files are merged into"),
    "since": dict(
        type=datetime.fromisoformat, help="recompute only what was delivered since"
    ),
    "table": dict(help="warehouse table as catalog.schema.table"),
    "columns": dict(nargs="+"),
    "date-column": dict(),
    "start": dict(type=date.fromisoformat),
    "end": dict(type=date.fromisoformat),
    "where": dict(help="SQL predicate"),
    "wkt-column": dict(
        help="column that holds a WKT point, or an array of them for a line"
    ),
    "geometry-type": dict(choices=["point", "line"], default="point"),
    "lon-lat": dict(nargs=2, default=["stop_lon", "stop_lat"], metavar=("LON", "LAT")),
    "crs": dict(default=WGS84, help="coordinate system to project to"),
    "format": dict(choices=["geoparquet", "geojson", "geojsonl"], default="geoparquet"),
    "properties": dict(
        help="feature properties to read, such as 'name string, population long'"
    ),
    "lines": dict(action="store_true", help="read .geojsonl files instead of .geojson"),
    "replace": dict(action="store_true", help="replace whatever is at the target"),
    "every": dict(help="keep running at this interval, such as '5 minutes'"),
}
_RULE_OPTIONS = "holidays daily-period missing-days-are-zero derive-ridership-from"
_DATASET_OPTIONS = "aliases counted-through"
_GEOMETRY_OPTIONS = "wkt-column geometry-type crs format"

_COMMANDS: list[tuple[Callable[[SparkSession, Arguments], None], str, str]] = []


def _command(required: str, optional: str = ""):
    def register(handler):
        _COMMANDS.append((handler, required, optional))
        return handler

    return register


def _require_option(args: Arguments, option: str) -> str:
    if (value := getattr(args, option.replace("-", "_"))) is None:
        raise SystemExit(f"this job also needs --{option}")
    return value


def _load_datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the manifest and apply any command-line overrides."""
    aliases, cutoff_dates = (
        dict(getattr(args, name, None) or ()) for name in ("aliases", "counted_through")
    )
    counted_through = {
        dataset: date.fromisoformat(day) for dataset, day in cutoff_dates.items()
    }
    manifest = read_parquet(spark, _require_option(args, "manifest"), schemas.MANIFEST)
    return with_settings(manifest, aliases, counted_through)


def _load_gtfs_stops(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_gtfs_stops(spark, _require_option(args, "gtfs-stops"))


def _load_holidays(spark: SparkSession, args: Arguments) -> tuple[date, ...]:
    return read_holidays(spark, args.holidays) if args.holidays else ()


def _load_release_inputs(spark: SparkSession, args: Arguments) -> tuple[DataFrame, ...]:
    counts_df = union_agencies(read_counts(spark, path) for path in args.counts)
    return counts_df, _load_datasets(spark, args), _load_gtfs_stops(spark, args)


def _build_averaging_rules(spark: SparkSession, args: Arguments) -> AveragingRules:
    return AveragingRules(
        holidays=_load_holidays(spark, args),
        daily_period=args.daily_period,
        missing_days_are_zero=args.missing_days_are_zero,
        derive_ridership_from=args.derive_ridership_from,
    )


def _write_table(df: DataFrame, path: str, overwrite: bool) -> None:
    if not overwrite and storage.exists(df.sparkSession, path):
        raise SystemExit(f"{path} exists; pass --replace to write over it")
    (write_csv if path.endswith(".csv") else write_parquet)(df, path)


def _write_output(df: DataFrame, args: Arguments) -> None:
    """Write geospatial data in ``--format``, and other data as CSV or Parquet by file extension."""
    folder, _, name = args.target.rstrip("/").rpartition("/")
    if GEOMETRY not in df.columns:
        _write_table(df, args.target, args.replace)
    elif args.format == "geoparquet":
        write_geoparquet(reproject(df, args.crs), folder or ".", name)
    else:
        write_geojson(reproject(df, args.crs), folder or ".", name, args.format)


@_command("source manifest gtfs-stops work target", _RULE_OPTIONS)
def collect(spark: SparkSession, args: Arguments) -> None:
    """Run the full collection pipeline, from a landing folder to the public folder."""
    inputs = args.source, args.manifest, args.gtfs_stops
    run_collection(
        spark, *inputs, args.work, args.target, _build_averaging_rules(spark, args)
    )


@_command(
    "source long-table manifest gtfs-stops work target",
    f"{_RULE_OPTIONS} {_DATASET_OPTIONS}",
)
def collect_again(spark: SparkSession, args: Arguments) -> None:
    """Merge a landing folder into the stored long table and publish a full release."""
    tables = (_load_datasets(spark, args), _load_gtfs_stops(spark, args))
    rules = _build_averaging_rules(spark, args)
    run_incremental_collection(
        args.source, args.long_table, *tables, args.work, args.target, rules
    )


@_command("source manifest target")
def standardize(spark: SparkSession, args: Arguments) -> None:
    """Standardize agency files, writing <target>/long and <target>/quarantine."""
    stages.standardize_stage(
        read_uploads(spark, args.source), _load_datasets(spark, args), args.target
    )


@_command("counts manifest gtfs-stops target")
def enrich(spark: SparkSession, args: Arguments) -> None:
    """Enrich stops with GTFS attributes, writing <target>/stops and <target>/counts."""
    stages.enrich_stage(*_load_release_inputs(spark, args), args.target)


@_command("counts manifest gtfs-stops target", f"{_RULE_OPTIONS} {_DATASET_OPTIONS}")
def release(spark: SparkSession, args: Arguments) -> None:
    """Write average daily ridership per stop and a report of excluded records."""
    stages.release_stage(
        *_load_release_inputs(spark, args),
        _build_averaging_rules(spark, args),
        args.target,
    )


@_command("counts manifest gtfs-stops target")
def catalog(spark: SparkSession, args: Arguments) -> None:
    """Write the dataset catalog."""
    stages.catalog_stage(*_load_release_inputs(spark, args), args.target)


@_command("source target")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Validate the release tables in a private folder and publish them as CSV."""
    stages.publish_stage(spark, args.source, args.target)


@_command("source target")
def ingest_csv(spark: SparkSession, args: Arguments) -> None:
    """Store a landing folder's CSV files as one Parquet dataset per agency dataset."""
    ingest.ingest_csv_files(spark, args.source, args.target)


@_command("source target")
def ingest_excel(spark: SparkSession, args: Arguments) -> None:
    """Convert a landing folder's workbooks to Parquet."""
    ingest.convert_workbooks(spark, args.source, args.target)


@_command("source target")
def ingest_sites(spark: SparkSession, args: Arguments) -> None:
    """Convert a landing folder's site workbooks to GeoParquet."""
    ingest.convert_site_workbooks(spark, args.source, args.target)


@_command("source manifest target", "types")
def ingest_tables(spark: SparkSession, args: Arguments) -> None:
    """Store a landing folder's files as Parquet with typed numeric and date columns."""
    ingest_typed(
        args.source, _load_datasets(spark, args), args.target, dict(args.types or ())
    )


@_command("source properties target", "crs")
def convert_geojson(spark: SparkSession, args: Arguments) -> None:
    """Convert a folder of GeoJSON to <target>/features.parquet and report malformed input."""
    convert_layers(
        spark, args.source, StructType.fromDDL(args.properties), args.target, args.crs
    )


@_command("source target")
def unpack(spark: SparkSession, args: Arguments) -> None:
    """Restore a landing folder from a Parquet table of uploads."""
    unpack_uploads(read_uploads(spark, args.source), args.target)


@_command("source manifest target")
def load_new(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load files not yet recorded in the ledger in <target>."""
    print(
        ledger.load_new_files(args.source, _load_datasets(spark, args), args.target),
        "new files",
    )


@_command("counts target")
def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert standardized rows into the stored long table."""
    counts_df = union_agencies(
        read_counts(spark, path, schemas.LONG_TABLE) for path in args.counts
    )
    updates.upsert_counts(counts_df, updates.long_table(spark, args.target))


@_command(
    "counts manifest gtfs-stops target log", f"{_RULE_OPTIONS} {_DATASET_OPTIONS} since"
)
def refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored release and log the changes."""
    table = updates.release_table(spark, args.target)
    inputs = *_load_release_inputs(spark, args), _build_averaging_rules(spark, args)
    updates.refresh_stored_release(*inputs, table, args.log, args.since)


@_command("gtfs-stops target")
def stop_history(spark: SparkSession, args: Arguments) -> None:
    """Merge new GTFS snapshots into the stop history table."""
    table = updates.stop_history_table(spark, args.target)
    updates.merge_snapshots(_load_gtfs_stops(spark, args), table)


@_command(
    "table target", f"columns date-column start end where replace {_GEOMETRY_OPTIONS}"
)
def extract(spark: SparkSession, args: Arguments) -> None:
    """Extract a warehouse table, with optional filtering and geometry parsing."""
    df = warehouse.extract(
        spark,
        *args.table.split(".", 2),
        columns=args.columns,
        date_column=args.date_column,
        start=args.start,
        end=args.end,
        predicate=args.where,
        geometry_column=args.wkt_column,
        geometry_type=args.geometry_type,
    )
    _write_output(df, args)


@_command("source target", f"lon-lat {_GEOMETRY_OPTIONS}")
def export(spark: SparkSession, args: Arguments) -> None:
    """Export a Parquet table or CSV file as points or lines, normalizing CSV headers."""
    if args.source.lower().endswith(".csv"):
        df = snakecase_columns(scan_csv(spark, args.source))
    else:
        df = spark.read.parquet(args.source)
    if args.wkt_column:
        _write_output(from_wkt(df, args.wkt_column, args.geometry_type), args)
    else:
        _write_output(points_from_lonlat(df, *args.lon_lat), args)


@_command("source properties target log", "name lines replace")
def import_geojson(spark: SparkSession, args: Arguments) -> None:
    """Read a folder of GeoJSON, or one named layer in it, into a Parquet table."""
    file_format = geojson.LINES if args.lines else geojson.COLLECTION
    documents = geojson.read_documents(spark, args.source, file_format, args.name)
    properties = StructType.fromDDL(args.properties)
    _write_table(
        geojson.parse_features(documents, properties, file_format),
        args.target,
        args.replace,
    )
    _write_table(
        geojson.broken_documents(documents, file_format), args.log, args.replace
    )


@_command("name source target", "manifest gtfs-stops holidays every")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job: submissions, averages, latest-period, corrections, hourly or journeys."""

    def read_stream(schema: StructType) -> DataFrame:
        return runner.read_parquet_stream(spark, args.source, schema)

    sink_args = args.target, args.every
    match args.name:
        case "submissions":
            uploads = runner.watch_landing(spark, args.source, *sink_args)
            job = submissions.start_submissions(
                uploads, _load_datasets(spark, args), *sink_args
            )
        case "averages":
            feed_stops = select_feed_stops(
                _load_datasets(spark, args), _load_gtfs_stops(spark, args)
            )
            counts_df = read_stream(schemas.STOP_COUNTS)
            job = counts.start_stop_averages(
                counts_df, feed_stops, _load_holidays(spark, args), *sink_args
            )
        case "latest-period":
            counts_df = read_stream(schemas.STOP_COUNTS)
            job = counts.start_latest_period(
                counts_df, _load_datasets(spark, args), *sink_args
            )
        case "corrections":
            counts_df = read_stream(schemas.STOP_COUNTS)
            job = counts.start_corrections(
                counts_df, _load_datasets(spark, args), *sink_args
            )
        case "hourly":
            job = taps.start_hourly(read_stream(schemas.FARE_TAPS), *sink_args)
        case "journeys":
            job = taps.start_journeys(read_stream(schemas.FARE_TAPS), *sink_args)
        case _:
            raise SystemExit(f"unknown stream {args.name!r}")
    # A separate streaming query watches the landing folder; its failure must also stop the job.
    (spark.streams.awaitAnyTermination if args.every else job.awaitTermination)()


@_command("name data", "target replace log")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a query over a data folder; show its first rows, or store it as Parquet or *.csv."""
    if args.name not in QUERIES:
        raise SystemExit(f"unknown query {args.name!r}; see the list command")
    query_fn = QUERIES[args.name]
    accepts_report = "report" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark, args.data, **({"report": args.log} if accepts_report else {})
    )
    if args.target:
        _write_table(result_df, args.target, args.replace)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stopflow", description="Stop-level transit ridership."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for options, is_required in ((required, True), (optional, False)):
            for option in options.split():
                subparser.add_argument(
                    f"--{option}", required=is_required, **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stopflow").setLevel(logging.INFO)
    args.run(build_session(), args)
