"""Binary classifier that predicts whether a trip will be tipped."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.geo import grid_cell, pack_cell
from tripmill.functions.times import to_local
from tripmill.functions.validity import valid_amount, valid_coordinates
from tripmill.models.split import DEFAULT_CUT_OFF, split_by_pickup_time
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.scratch import materialize, create_scratch_folder

MAX_PARTY_SIZE = 6
# L2 regularization, expressed as the standard deviation of a normal prior on each coefficient, in log odds.
EFFECT_PRIOR_STDDEV = 0.3
FEATURE_SLOTS = 1 << 14


def tip_model(
    trips: DataFrame, cut_off: str = DEFAULT_CUT_OFF, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Train on valid trips before `cut_off` and return `tipped` and its probability for the remaining valid trips."""
    has_valid_amounts = valid_amount(F.col("fare_amount"), rules) & valid_amount(
        F.col("tip_amount"), rules
    )
    train_df, test_df = split_by_pickup_time(
        trips.filter(has_valid_amounts & valid_coordinates(rules)), cut_off
    )
    return predict_tips(fit_tip_model(train_df, rules), test_df, rules).select(
        "pickup_datetime",
        "pickup_latitude",
        "pickup_longitude",
        "fare_amount",
        (F.col("tip_amount") > 0).alias("tipped"),
        "tip_probability",
    )


def fit_tip_model(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> PipelineModel:
    """Fit a logistic regression on passenger count and on pickup location and hour at multiple granularities.

    All features are categorical, so trips with the same features and label are aggregated into one
    weighted row. Regularization shrinks fine-grained effects with little data toward the coarser ones.
    """
    features = _categorical_features(rules)
    train_df = (
        trips.withColumns(features)
        .groupBy(*features, (F.col("tip_amount") > 0).cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # One pseudo-observation per class keeps the odds finite if the training set is empty or has only one class.
    prior = create_local_df(
        trips.sparkSession, [(0.0, 1), (1.0, 1)], "label double, weight bigint"
    )
    train_df = materialize(
        train_df.unionByName(prior, allowMissingColumns=True), "tips"
    )
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    feature_names = list(features)
    stages = [
        FeatureHasher(
            inputCols=feature_names,
            categoricalCols=feature_names,
            numFeatures=FEATURE_SLOTS,
            outputCol="features",
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=1 / (EFFECT_PRIOR_STDDEV**2 * total_weight),
            standardization=False,
            maxIter=30,
            tol=1e-5,
        ),
    ]
    return _without_training_summary(
        Pipeline(stages=stages).fit(train_df), trips.sparkSession
    )


def predict_tips(
    model: PipelineModel, trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Add `tip_probability`. The tip and total amounts are not used as features, and null inputs are allowed."""
    scored = model.transform(trips.withColumns(_categorical_features(rules)))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("tip_probability")
    )


def _without_training_summary(
    model: PipelineModel, spark: SparkSession
) -> PipelineModel:
    """Save and reload the model to drop its training summary.

    A newly fitted classifier is serialized into scoring tasks with its training summary, which references
    the session. A session that has ever had an `Observation` cannot be serialized.
    """
    path = f"{create_scratch_folder(spark, 'tips')}/model"
    model.write().session(spark).save(path)
    return PipelineModel.read().session(spark).load(path)


def _categorical_features(rules: TripRules) -> dict[str, Column]:
    hour = F.hour(to_local(F.col("pickup_datetime"), rules.local_zone))
    passenger_count = F.col("passenger_count")
    return {
        "district": pack_cell(*grid_cell("pickup", per_degree=10)),
        "quarter": pack_cell(*grid_cell("pickup", per_degree=20)),
        "block": pack_cell(*grid_cell("pickup", per_degree=40)),
        "part_of_day": F.floor(hour / 6),
        "hour": hour,
        "party": F.when(passenger_count.between(1, MAX_PARTY_SIZE), passenger_count),
    }
