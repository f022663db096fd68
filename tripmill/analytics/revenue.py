"""Trip and revenue reports by calendar period. Unlike the mart, revenue excludes NaN and infinite totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.numbers import sum_finite_revenue
from tripmill.functions.times import (
    SECONDS_PER_HOUR,
    date_key,
    elapsed_seconds,
    month_number,
    pickup_day,
    season,
    to_local,
    to_utc,
    trip_seconds,
    year_month,
)
from tripmill.functions.validity import valid_amount, is_valid_duration
from tripmill.toolkit.subtotals import with_subtotals

TRAILING_DAYS = (7, 28)


def period_rollup(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Roll up trips, active days, revenue and mean duration by day, month and year, with a grand total."""
    valid_seconds = F.when(is_valid_duration(trip_seconds(), rules), trip_seconds())
    daily_totals = _aggregate_by_period(
        trips,
        pickup_day(),
        F.sum(valid_seconds).alias("seconds"),
        F.count(valid_seconds).alias("timed"),
    )
    day = date_key(F.col("pickup_day"))
    periods = {
        "day": day,
        "month": F.substring_index(day, "-", 2),
        "year": F.substring_index(day, "-", 1),
    }
    measures = {
        "trips": F.zeroifnull(F.sum("trips")),
        "active_days": F.count("*"),
        "revenue": F.sum("revenue"),
        "avg_duration_minutes": F.try_divide(F.sum("seconds"), F.sum("timed")) / 60,
    }
    rolled_up = with_subtotals(
        daily_totals.withColumns(periods), [[grain] for grain in periods], measures
    )
    return rolled_up.select(
        F.coalesce(
            *(F.when(F.isnotnull(grain), grain) for grain in periods), F.lit("all")
        ).alias("grain"),
        F.coalesce(*periods, F.lit("all")).alias("period"),
        *measures,
    )


def monthly_trends(trips: DataFrame) -> DataFrame:
    """Return monthly totals with month-over-month and year-over-year ratios and year-to-date revenue.

    A ratio is null if the comparison month has no trips; it never falls back to an earlier month.
    """
    month_index, year = F.col("number"), F.col("year")
    monthly_totals = _aggregate_by_period(
        trips, month_number(F.col("pickup_datetime")).alias("number")
    ).select("*", *year_month(month_index))
    # Replicate each month into the next year's window partition so years can be computed independently.
    replicated = monthly_totals.withColumn(
        "seen_from", F.explode(F.array(year, year + 1))
    )
    year_window = Window.partitionBy("seen_from").orderBy(month_index)
    is_original = F.col("seen_from") == year
    ratios = {
        f"{measure}_vs_previous_{period}": F.try_divide(
            measure,
            F.max(measure).over(year_window.rangeBetween(-lag_months, -lag_months)),
        )
        for period, lag_months in (("month", 1), ("year", 12))
        for measure in ("trips", "revenue")
    }
    trends = {
        **ratios,
        "revenue_year_to_date": F.sum(F.when(is_original, F.col("revenue"))).over(
            year_window
        ),
    }
    return (
        replicated.withColumns(trends)
        .filter(is_original)
        .select("year", "month", "trips", "revenue", *trends)
    )


def rolling_daily_revenue(trips: DataFrame) -> DataFrame:
    """Return each day's totals over the trailing 7 and 28 calendar days, and its trip count rank in its month."""
    day = F.col("pickup_day")
    pickup_month = F.trunc(day, "month")
    last_affected_month = F.trunc(day + (max(TRAILING_DAYS) - 1), "month")
    # Replicate a day into the next month if that month's trailing windows need it, so months are independent.
    replicated = _aggregate_by_period(trips, pickup_day()).withColumn(
        "seen_from",
        F.explode(F.array_distinct(F.array(pickup_month, last_affected_month))),
    )
    month_window = Window.partitionBy("seen_from")
    is_original = F.col("seen_from") == pickup_month
    trailing_totals = {
        f"{measure}_{days}d": F.sum(measure).over(
            month_window.orderBy(F.unix_date(day)).rangeBetween(1 - days, 0)
        )
        for days in TRAILING_DAYS
        for measure in ("trips", "revenue")
    }
    rank = F.rank().over(month_window.orderBy(is_original.desc(), F.desc("trips")))
    return (
        replicated.withColumns({**trailing_totals, "trips_rank_in_month": rank})
        .filter(is_original)
        .drop("seen_from")
    )


def local_day_revenue(
    trips: DataFrame, time_zone: str = DEFAULT_RULES.local_zone
) -> DataFrame:
    """Aggregate trips and revenue by date in `time_zone`, accounting for 23- and 25-hour DST days.

    `shifted_trips` counts trips whose local date differs from the UTC date used by the mart.
    """
    utc_day = F.col("pickup_datetime").cast("date")
    local_day = F.col("local_day")
    local_trips = trips.withColumn(
        "local_day", to_local(F.col("pickup_datetime"), time_zone).cast("date")
    )
    start, end = (
        to_utc(midnight.cast("timestamp_ntz"), time_zone)
        for midnight in (local_day, local_day + 1)
    )
    hours_in_day = F.rint(elapsed_seconds(start, end) / SECONDS_PER_HOUR).cast("int")
    return _aggregate_by_period(
        local_trips, local_day, F.count_if(utc_day != local_day).alias("shifted_trips")
    ).select(
        local_day,
        "trips",
        "revenue",
        hours_in_day.alias("hours_in_day"),
        (F.col("trips") / hours_in_day).alias("trips_per_hour"),
        "shifted_trips",
    )


def season_passenger_summary(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate fares and tips by season and passenger count, with subtotals labelled `all`."""
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    unknown = F.lit("unknown")
    group_totals = (
        trips.filter(valid_amount(fare, rules) & valid_amount(tip, rules))
        .groupBy(
            F.coalesce(season(F.col("pickup_datetime")), unknown).alias("season"),
            "passenger_count",
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(fare).alias("fares"),
            F.sum(tip).alias("tips"),
            F.count_if(tip > 0).alias("tipped"),
        )
        .withColumn(
            "passengers", F.coalesce(F.col("passenger_count").cast("string"), unknown)
        )
    )
    measures = {
        "trips": F.zeroifnull(F.sum("rows")),
        "avg_fare": F.sum("fares") / F.sum("rows"),
        "tipped_share": F.sum("tipped") / F.sum("rows"),
        "tip_rate": F.try_divide(F.sum("tips"), F.sum("fares")),
    }
    summary = with_subtotals(
        group_totals, [["season", "passengers"], ["season"], ["passengers"]], measures
    )
    return summary.fillna("all")


def _aggregate_by_period(
    trips: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute `trips`, `revenue` and any `extra_aggs` per period, excluding trips with a null pickup time."""
    dated_trips = trips.filter(F.isnotnull("pickup_datetime"))
    return dated_trips.groupBy(period).agg(
        F.count("*").alias("trips"), sum_finite_revenue().alias("revenue"), *extra_aggs
    )
