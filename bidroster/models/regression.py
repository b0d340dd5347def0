"""Spark ML linear models and their shared vehicle features."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidroster.functions.times import utc_date
from bidroster.storage.scratch import materialize_with_metrics

_REGULARISATION = 1e-3
_N_HASHED_FEATURES = 512
_MAX_PLAUSIBLE_AGE_YEARS = 80
_MAX_PLAUSIBLE_MILEAGE = 2_000_000


def vehicle_features() -> dict[str, Column]:
    """Return the numeric feature expressions for a detailed auction.

    Null or out-of-range values are imputed as 0 and flagged in a missing-value indicator.
    """
    opening_year = F.year(utc_date("opened_second"))
    has_valid_age = F.col("model_year").between(
        opening_year - _MAX_PLAUSIBLE_AGE_YEARS, opening_year + 1
    )
    has_valid_mileage = F.col("mileage").between(0, _MAX_PLAUSIBLE_MILEAGE)
    age = F.when(
        has_valid_age, F.greatest(opening_year - F.col("model_year"), F.lit(0))
    ).otherwise(0.0)
    return {
        "age": age,
        "log_age": F.log1p(age),
        "lacks_age": F.when(has_valid_age, 0.0).otherwise(1.0),
        "root_mileage": F.when(
            has_valid_mileage, F.sqrt(F.col("mileage") / 100_000)
        ).otherwise(0.0),
        "lacks_mileage": F.when(has_valid_mileage, 0.0).otherwise(1.0),
    }


def add_predicted_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label: Column,
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on `training_df` and add the `probability` that `label` is true to `scoring_df`."""
    estimator = LogisticRegression(
        regParam=_REGULARISATION, maxIter=30, tol=1e-4, probabilityCol="by_class"
    )
    return _fit_and_predict(
        estimator,
        vector_to_array(F.col("by_class"))[1],
        "probability",
        training_df,
        scoring_df,
        label,
        numeric_cols,
        (),
    )


def add_predicted_value(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Fit a ridge regression on `training_df` and add the `expected` value of `label` to `scoring_df`."""
    estimator = LinearRegression(
        regParam=_REGULARISATION, solver="normal", standardization=False
    )
    return _fit_and_predict(
        estimator,
        F.col("prediction"),
        "expected",
        training_df,
        scoring_df,
        label,
        numeric_cols,
        categorical_cols,
    )


def _fit_and_predict(
    estimator: Estimator,
    prediction: Column,
    output_col: str,
    training_df: DataFrame,
    scoring_df: DataFrame,
    label: Column,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    examples, label_range = materialize_with_metrics(
        training_df.select(
            label.cast("double").alias("label"), *numeric_cols, *categorical_cols
        ),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if label_range["least"] == label_range["greatest"]:
        # An empty training set or a constant label leaves nothing to fit, so predict a constant.
        return scoring_df.withColumn(output_col, F.lit(label_range["least"] or 0.0))
    stages = [
        VectorAssembler(inputCols=list(numeric_cols), outputCol="features"),
        estimator,
    ]
    if categorical_cols:
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="hashed",
            numFeatures=_N_HASHED_FEATURES,
        )
        stages = [
            hasher,
            VectorAssembler(inputCols=[*numeric_cols, "hashed"], outputCol="features"),
            estimator,
        ]
    return (
        Pipeline(stages=stages)
        .fit(examples)
        .transform(scoring_df)
        .select(*scoring_df.columns, prediction.alias(output_col))
    )
