"""Trip duration prediction from features available at pickup."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import straight_miles
from tripmill.functions.times import to_local, trip_seconds
from tripmill.functions.validity import valid_coordinates, is_valid_duration
from tripmill.models.split import DEFAULT_CUT_OFF, split_by_pickup_time
from tripmill.schema import COORDINATE_COLUMNS
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.quantiles import MEDIAN_POSITIONS, histogram_quantiles, median
from tripmill.toolkit.scratch import materialize

# Added to the haversine distance, because even a trip that ends where it began takes time.
DISTANCE_OFFSET_MILES = 0.3
# Log-scale histogram bin widths: about 10% in distance and 2% in duration.
DISTANCE_BIN_WIDTH = 0.1
DURATION_BIN_WIDTH = 0.02
DAILY_HARMONICS = 4

# Prior pseudo-observation: about two miles in twelve minutes. Its weight is negligible compared with
# real trips, but it allows fitting on an empty training set.
_PRIOR = (0.8, 12, 0, 2.5, 0.001)
_SUMMARY_SCHEMA = (
    "log_miles double, hour int, weekend int, log_minutes double, weight double"
)


def duration_model(
    trips: DataFrame, cut_off: str = DEFAULT_CUT_OFF, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Train on valid trips before `cut_off` and return actual and predicted minutes for the remaining valid trips."""
    train_df, test_df = split_by_pickup_time(
        trips.filter(
            valid_coordinates(rules) & is_valid_duration(trip_seconds(), rules)
        ),
        cut_off,
    )
    return predict_minutes(fit_duration_model(train_df, rules), test_df, rules).select(
        "pickup_datetime",
        *COORDINATE_COLUMNS,
        (trip_seconds() / 60).alias("actual_minutes"),
        "predicted_minutes",
    )


def fit_duration_model(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> PipelineModel:
    """Regress log minutes on a cubic in log distance and daily Fourier terms for weekdays and weekends.

    The model is fitted on the median of each distance bin and hour, which makes it robust to outliers
    such as meters left running.
    """
    fourier_terms = [
        f"{func}(hour * {n} * pi() / 12)"
        for n in range(1, DAILY_HARMONICS + 1)
        for func in ("sin", "cos")
    ]
    terms = [
        *(f"pow(log_miles, {power})" for power in (1, 2, 3)),
        "weekend",
        *fourier_terms,
        *(f"weekend * {term}" for term in fourier_terms),
    ]
    feature_names = [f"_term_{i}" for i in range(len(terms))]
    select_list = ", ".join(
        f"{term} AS {name}" for term, name in zip(terms, feature_names, strict=True)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LinearRegression(
            labelCol="log_minutes", weightCol="weight", solver="normal", regParam=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(_median_durations(trips, rules), "durations")
    )


def predict_minutes(
    model: PipelineModel, trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Add `predicted_minutes`, clamped to the valid range. Trips need a pickup time and both coordinate pairs."""
    minutes = F.least(
        F.greatest(F.exp("prediction"), F.lit(rules.min_seconds / 60)),
        F.lit(rules.max_seconds / 60),
    )
    scored = model.transform(trips.withColumns(_feature_columns(rules)))
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def _median_durations(trips: DataFrame, rules: TripRules) -> DataFrame:
    """Return the median `log_minutes` per combination of `_feature_columns`, with its trip count as `weight`."""

    def round_to_bin(value: Column, width: float) -> Column:
        return F.rint(value / width) * width

    features = _feature_columns(rules)
    features["log_miles"] = round_to_bin(features["log_miles"], DISTANCE_BIN_WIDTH)
    histogram = (
        trips.withColumns(features)
        .groupBy(
            *features,
            round_to_bin(F.log(trip_seconds() / 60), DURATION_BIN_WIDTH).alias("value"),
        )
        .agg(F.count("*").alias("weight"))
    )
    quantiles = histogram_quantiles(
        histogram, list(features), MEDIAN_POSITIONS, F.sum("weight").alias("weight")
    )
    medians = quantiles.select(*features, median().alias("log_minutes"), "weight")
    return medians.unionByName(
        create_local_df(trips.sparkSession, [_PRIOR], _SUMMARY_SCHEMA)
    )


def _feature_columns(rules: TripRules) -> dict[str, Column]:
    local_time = to_local(F.col("pickup_datetime"), rules.local_zone)
    return {
        "log_miles": F.log(straight_miles() + DISTANCE_OFFSET_MILES),
        "hour": F.hour(local_time),
        "weekend": (F.weekday(local_time) >= 5).cast("int"),
    }
