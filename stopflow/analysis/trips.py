"""Route and trip analyses: loads, counter validation, schedule expansion and passenger flows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopflow.functions.calendar import Holidays, day_bit, day_type, month_start
from stopflow.functions.columns import all_not_null
from stopflow.functions.geometry import distance, is_in_region
from stopflow.functions.keys import STOP_KEYS
from stopflow.functions.measures import safe_divide, sum_or_zero, sum_columns
from stopflow.functions.projection import position
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.counts import filter_daily_boardings, filter_daily_records
from stopflow.operators.enrich import enrich_stops, match_by_name
from stopflow.operators.feeds import FEED
from stopflow.operators.ranking import compute_bucket_offsets, with_preceding_weight
from stopflow.scaling import spread
from stopflow.storage import materialize

TRIP_RUN_KEYS = ["dataset_name", "trip_id", "service_date"]
ROUTE_DIRECTION_KEYS = ["dataset_name", "route_id", "direction"]

METRES_PER_MILE = 1609.344


def route_ridership(counts: DataFrame, holidays: Holidays) -> DataFrame:
    """Compute average daily boardings per route, direction and day type."""
    route_keys = [*ROUTE_DIRECTION_KEYS, "day_type"]
    stop_months = (
        filter_daily_boardings(counts)
        .filter(all_not_null("route_id"))
        .withColumn("day_type", day_type("service_date", holidays))
        .groupBy(*route_keys, "route_name", "stop_key", month_start("service_date"))
        .agg(*sum_columns("boardings"), F.bit_or(day_bit("service_date")).alias("days"))
    )
    # Grouping each route by stop and by month gives both distinct counts in one shuffle.
    dimensions = ["stop_key", "month_first_day"]
    stops_and_months = stop_months.groupingSets(
        [[*route_keys, dim] for dim in dimensions], *route_keys, *dimensions
    )
    is_month = F.col("stop_key").isNull()
    n_days = F.sum(F.when(is_month, F.bit_count("days")))
    return (
        stops_and_months.agg(
            *sum_columns("boardings"),
            F.bit_or("days").alias("days"),
            F.min("route_name").alias("name"),
        )
        .groupBy(*route_keys)
        .agg(
            F.min("name").alias("route_name"),
            n_days.cast("int").alias("n_days"),
            F.count("stop_key").alias("n_stops"),
            (F.sum(F.when(is_month, F.col("boardings"))) / n_days).alias(
                "avg_daily_boardings"
            ),
        )
    )


def _trip_run_window() -> WindowSpec:
    return Window.partitionBy("trip_id", "service_date", "dataset_name").orderBy(
        "stop_sequence"
    )


def _compute_stop_loads(daily_records: DataFrame, *min_cols: str) -> DataFrame:
    """Return one row per stop visit of each trip run, with the passenger ``load`` on departure.

    Expects records from ``filter_daily_records``. Keeps the minimum of each of ``min_cols``.
    """
    net_boardings = sum_or_zero("boardings") - sum_or_zero("alightings")
    return (
        daily_records.filter(all_not_null("trip_id", "stop_sequence"))
        .groupBy("trip_id", "service_date", "dataset_name", "stop_sequence")
        .agg(
            net_boardings.alias("change"),
            *(F.min(name).alias(name) for name in ("stop_key", *min_cols)),
        )
        .withColumn("load", F.sum("change").over(_trip_run_window()))
    )


def segment_passenger_miles(
    counts: DataFrame, feed: DataFrame, holidays: Holidays
) -> DataFrame:
    """Compute passengers and passenger miles between consecutive enriched stops of each route.

    Legs are aggregated per segment before joining positions to avoid skew from busy stops.
    """
    feed = materialize(feed, "feed")
    full_run_window = _trip_run_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    endpoint_keys = ["from_stop_key", "to_stop_key"]
    leg_cols = {
        **{
            name: F.min(name).over(full_run_window)
            for name in ("route_id", "direction")
        },
        "from_stop_key": F.col("stop_key"),
        "to_stop_key": F.lead("stop_key").over(_trip_run_window()),
        "passengers": F.greatest("load", F.lit(0.0)),
        "n_legs": F.lit(1),
    }
    segments = (
        _compute_stop_loads(
            match_by_name(filter_daily_records(counts), feed), "route_id", "direction"
        )
        .withColumns(leg_cols)
        .filter(all_not_null("to_stop_key"))
        .groupBy(*ROUTE_DIRECTION_KEYS, *endpoint_keys, "service_date")
        .agg(*sum_columns("n_legs", "passengers"))
        .groupBy(
            *ROUTE_DIRECTION_KEYS, day_type("service_date", holidays), *endpoint_keys
        )
        .agg(
            *sum_columns("n_legs", "passengers"),
            F.avg("passengers").alias("avg_daily_passengers"),
        )
    )
    stop_positions = (
        enrich_stops(counts, feed).filter(is_in_region()).select(*STOP_KEYS, position())
    )
    with_positions = segments
    stop_positions = materialize(stop_positions, "places")
    for key in endpoint_keys:
        with_positions = with_positions.join(
            stop_positions.toDF("dataset_name", key, f"{key}_at"),
            ["dataset_name", key],
            "left",
        )
    length_m = distance(*(F.col(f"{key}_at") for key in endpoint_keys))
    passenger_miles = F.col("passengers") * length_m / METRES_PER_MILE
    return with_positions.select(
        *segments.columns,
        length_m.alias("length_m"),
        passenger_miles.alias("passenger_miles"),
    )


def trip_peak_load(counts: DataFrame) -> DataFrame:
    """Summarize the passenger load of each trip run, including the stop where it peaks."""
    peak = F.min(F.struct(-F.col("load"), "stop_sequence", "stop_key"))
    return (
        _compute_stop_loads(filter_daily_records(counts))
        .groupBy(*TRIP_RUN_KEYS)
        .agg(
            F.count("*").cast("int").alias("n_calls"),
            F.max("load").alias("peak_load"),
            peak["stop_sequence"].alias("peak_sequence"),
            peak["stop_key"].alias("peak_stop_key"),
            F.min("load").alias("min_load"),
            F.max_by("load", "stop_sequence").alias("final_load"),
        )
    )


def counter_balance(counts: DataFrame, tolerance_percent: float = 5.0) -> DataFrame:
    """Count runs per route whose boardings and alightings differ by more than the tolerance."""
    boardings = F.col("boardings")
    imbalance = F.abs(boardings - F.col("alightings"))
    return (
        filter_daily_records(counts)
        .filter(all_not_null("trip_id"))
        .groupBy(*TRIP_RUN_KEYS, "route_id")
        .agg(
            *(
                sum_or_zero(measure).alias(measure)
                for measure in ("boardings", "alightings")
            )
        )
        .groupBy("dataset_name", "route_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(imbalance * (100 / tolerance_percent) > boardings).alias(
                "n_unbalanced"
            ),
            *sum_columns("boardings", "alightings"),
            safe_divide(F.sum(imbalance), F.sum(boardings)).alias("error_rate"),
        )
    )


def get_scheduled_calls(schedule: DataFrame) -> DataFrame:
    """Return ``n_scheduled`` per feed, stop and date, taking the maximum across duplicates."""
    by_day = schedule.filter(all_not_null("n_trips")).groupBy(
        FEED, "stop_id", "service_date"
    )
    return by_day.agg(F.max("n_trips").cast("long").alias("n_scheduled"))


def summarize_weekday_service(schedule: DataFrame, holidays: Holidays) -> DataFrame:
    """Count scheduled weekdays and average their scheduled stop visits, per feed and stop."""
    weekdays = schedule.filter(day_type("service_date", holidays) == "weekday")
    by_stop = get_scheduled_calls(weekdays).groupBy(FEED, "stop_id")
    return by_stop.agg(
        F.count("*").cast("int").alias("n_service_days"),
        F.avg("n_scheduled").alias("avg_trips"),
    )


def expand_uncounted_trips(
    counts: DataFrame, datasets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Scale up each stop's daily boardings by the ratio of scheduled to counted stop visits."""
    stop_day_keys = ["dataset_name", "stop_id", "service_date"]
    # One row per calendar date, so this is safe to broadcast regardless of schedule size.
    scheduled_dates = F.broadcast(schedule.select("service_date").distinct())
    counted = (
        filter_daily_boardings(counts)
        .filter(all_not_null("stop_id", "trip_id"))
        .join(scheduled_dates, "service_date", "left_semi")
        .groupBy(*stop_day_keys, "trip_id", "stop_sequence")
        .agg(*sum_columns("boardings"))
        .groupBy(*stop_day_keys)
        .agg(F.count("*").alias("n_counted"), *sum_columns("boardings"))
    )
    scheduled = get_scheduled_calls(schedule.filter(F.col("n_trips") > 0))
    return (
        attach_catalog(counted, datasets, [FEED], "inner")
        .join(scheduled, [FEED, "stop_id", "service_date"])
        .select(*stop_day_keys, "n_scheduled", "n_counted", "boardings")
        .withColumn(
            "factor", F.greatest(F.col("n_scheduled") / F.col("n_counted"), F.lit(1.0))
        )
        .withColumn("expanded_boardings", F.col("boardings") * F.col("factor"))
    )


def boardings_per_scheduled_trip(
    release: DataFrame, datasets: DataFrame, schedule: DataFrame, holidays: Holidays
) -> DataFrame:
    """Compute weekday boardings per scheduled stop visit for each stop in the release."""
    weekday_stops = release.filter(
        (F.col("day_type") == "weekday")
        & all_not_null("stop_id", "avg_daily_boardings")
    )
    return (
        attach_catalog(weekday_stops, datasets, [FEED])
        .join(summarize_weekday_service(schedule, holidays), [FEED, "stop_id"], "left")
        .fillna({"n_service_days": 0})
        .select(
            "dataset_id",
            "stop_id",
            "avg_daily_boardings",
            "n_service_days",
            "avg_trips",
        )
        .withColumn(
            "boardings_per_trip", safe_divide("avg_daily_boardings", "avg_trips")
        )
    )


def ride_check_sample(
    counts: DataFrame, holidays: Holidays, sample_one_in: int = 20
) -> DataFrame:
    """Draw a stratified sample of trip runs for manual checks, reproducible for auditing.

    Selects the runs with the smallest SHA-1 of ``dataset|trip|date`` per dataset and day type.
    """
    stratum_keys = ["dataset_name", "day_type"]
    unit_weight = F.lit(1)
    trips = filter_daily_records(counts).filter(all_not_null("trip_id"))
    runs = (
        materialize(
            trips.groupBy(*TRIP_RUN_KEYS).agg(*sum_columns("boardings")), "runs"
        )
        .select("*", day_type("service_date", holidays))
        .withColumn("ticket", F.sha1(F.concat_ws("|", *TRIP_RUN_KEYS)))
        .withColumn("bucket", F.substring("ticket", 1, 3))
    )
    stratum_size = F.col("group_size")
    sample_size = F.ceil(stratum_size / sample_one_in)
    candidate_buckets = compute_bucket_offsets(runs, stratum_keys, unit_weight).filter(
        F.col("offset") < sample_size
    )
    return (
        with_preceding_weight(
            runs, candidate_buckets, stratum_keys, ["ticket"], unit_weight
        )
        .filter(F.col("n_before") < sample_size)
        .withColumns(
            {"stratum_size": stratum_size, "weight": stratum_size / sample_size}
        )
        .select(*TRIP_RUN_KEYS, "day_type", "stratum_size", "weight", "boardings")
    )


def route_od_fitting(counts: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate origin-destination flows per route and direction by iterative proportional fitting.

    With all flows seeded at 1, each remains the product of an origin factor (``push``) and a
    destination factor (``pull``). Each scaling step therefore needs only a running sum along the
    route, and stop pairs are generated just once, for the output.
    """

    def sum_positive(measure: str) -> Column:
        return F.sum(F.when(F.col(measure) > 0, F.col(measure))).alias(measure)

    def sum_preceding(factor_col: str, order: Column) -> Column:
        route_window = Window.partitionBy(*ROUTE_DIRECTION_KEYS).orderBy(order)
        return F.sum(factor_col).over(
            route_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    origin_factor = F.try_divide(
        "boardings", sum_preceding("pull", F.desc("stop_sequence"))
    )
    destination_factor = F.try_divide(
        "alightings", sum_preceding("push", F.asc("stop_sequence"))
    )
    route_stops = (
        filter_daily_records(counts)
        .filter(all_not_null("route_id", "direction", "stop_sequence"))
        .groupBy(*ROUTE_DIRECTION_KEYS, "stop_sequence")
        .agg(sum_positive("boardings"), sum_positive("alightings"))
        .withColumns({"push": F.signum("boardings"), "pull": F.signum("alightings")})
        .transform(spread, "route_id")
    )
    for _ in range(iterations):
        route_stops = route_stops.withColumn("push", origin_factor).withColumn(
            "pull", destination_factor
        )
    route_stops = materialize(route_stops, "fitted-calls")

    def select_endpoints(sequence_alias: str, factor_col: str) -> DataFrame:
        fitted_stops = route_stops.filter(all_not_null(factor_col))
        return fitted_stops.select(
            *ROUTE_DIRECTION_KEYS,
            F.col("stop_sequence").alias(sequence_alias),
            factor_col,
        )

    flow = (F.col("push") * F.col("pull")).alias("flow")
    return (
        select_endpoints("from_sequence", "push")
        .join(select_endpoints("to_sequence", "pull"), ROUTE_DIRECTION_KEYS)
        .filter(F.col("from_sequence") < F.col("to_sequence"))
        .select(*ROUTE_DIRECTION_KEYS, "from_sequence", "to_sequence", flow)
    )
