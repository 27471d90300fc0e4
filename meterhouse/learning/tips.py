"""Models of tip share and tip probability."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sqrt

from meterhouse.functions.measures import is_finite
from meterhouse.functions.wallclock import is_weekend
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.regression import fit_least_squares
from meterhouse.sources.scratch import materialize

CARD_PAYMENT = 1

# Use far more hash buckets than there are zones and other feature values, so that collisions are rare.
NUM_HASH_FEATURES = 2**14


def fit_tip_share_regressions(facts_df: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit a linear model of tip share on distance, duration and card payment for each pickup hour with enough trips."""
    trips_df = facts_df.filter(is_finite(col("tip_amount"))).select(
        "pickup_hour",
        "tip_pct",
        col("trip_distance").alias("distance"),
        col("trip_duration_minutes").cast("double").alias("duration"),
        col("payment_type").eqNullSafe(CARD_PAYMENT).cast("double").alias("card"),
    )
    regressions_df = fit_least_squares(
        trips_df, ["pickup_hour"], "tip_pct", ["distance", "duration", "card"]
    )
    return regressions_df.withColumnRenamed("row_count", "trip_count").filter(
        col("trip_count") >= min_trips
    )


def get_card_trips(facts_df: DataFrame) -> DataFrame:
    """Return trips paid by card, with a ``tipped`` label. Tips are only recorded reliably for card payments."""
    return facts_df.filter(col("payment_type") == CARD_PAYMENT).withColumn(
        "tipped", col("tip_amount") != 0
    )


def with_tip_probability(train_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Add ``tip_probability`` to ``trips_df`` using a logistic regression trained on ``tipped`` in ``train_df``.

    All features are categorical, so the training data is pre-aggregated into counts per feature combination. The
    solver iterates over these weighted rows, whose number barely grows with the data, and each combination is scored
    only once. The probability defaults to 0.5 if the training set is empty.
    """
    features = _build_features()
    counts_df = materialize(
        train_df.withColumns(features)
        .groupBy(*features, col("tipped").cast("double"))
        .count()
    )
    train_count = counts_df.agg(F.sum("count")).first()[0]
    if not train_count:
        return trips_df.withColumn("tip_probability", lit(0.5))
    feature_cols = list(features)
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        numFeatures=NUM_HASH_FEATURES,
        outputCol="features",
    )
    # Regularization carries the weight of a few trips, so it stabilizes rare zones and weakens as the data grows.
    reg_param = 4 / train_count
    regression = LogisticRegression(
        labelCol="tipped",
        weightCol="count",
        family="binomial",
        regParam=reg_param,
        standardization=False,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(counts_df)

    features_df = trips_df.withColumns(features)
    probability = vector_to_array("probability")[1].alias("tip_probability")
    scores_df = materialize(
        model.transform(features_df.select(feature_cols).distinct()).select(
            *feature_cols, probability
        )
    )
    return lookup_join(features_df, scores_df, feature_cols, nulls_match=True).drop(
        *feature_cols
    )


def _build_features() -> dict[str, Column]:
    """Build categorical feature expressions using only information available before payment."""
    return {
        "_zone": col("pu_location_id"),
        "_hour": col("pickup_hour"),
        "_weekend": is_weekend(col("pickup_date")),
        "_distance": floor(sqrt("trip_distance") * 2),
    }
