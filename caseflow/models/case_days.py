"""Predict how many counted working days a permit will take, using features known at filing time.

Class, type, municipality and year each have a multiplicative effect on case duration, so ridge regression on
log-transformed days fits well. The normal equations are aggregated in a single pass over the cases.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import canonical_key
from caseflow.models.holdout import (
    SPLIT,
    TEST,
    TRAIN,
    BaselineComparison,
    in_split,
    assign_split,
)
from caseflow.operators.cards import PlaceLookup, with_municipality_label
from caseflow.settings import CASE

# Feature hashing dimension. Every feature value, however rare, is hashed twice, so full collisions are unlikely.
_N_WEIGHTS = 1024


def build_case_examples(cases: DataFrame, places: PlaceLookup) -> DataFrame:
    """Return each case in the case mart with its split, actual days (null if undecided) and filing-time features."""
    features = {
        "class": canonical_key("clasificacion_permiso"),
        "type": canonical_key("tipo_tramite"),
        "place": F.col("municipio"),
        "year": F.year("fecha_inicio_tramite"),
    }
    terms = (
        F.concat_ws("=", F.lit(f"{name}{salt}"), value)
        for name, value in features.items()
        for salt in (1, 2)
    )
    days = F.when(F.isnotnull("fecha_decide"), F.col("dias_habiles_sgc"))
    return with_municipality_label(cases, places).select(
        CASE,
        assign_split(days).alias(SPLIT),
        days.alias("actual_days"),
        F.array(*terms).alias("traits"),
    )


def fit(examples: DataFrame) -> PipelineModel | None:
    """Fit the pipeline on the training split, or return None if that split is empty."""
    train_df = examples.where(in_split(TRAIN)).withColumn(
        "label", F.log1p("actual_days")
    )
    n_cases = train_df.count()
    if n_cases == 0:
        return None
    # The L2 penalty shrinks each feature's effect toward the mean as much as two average cases would.
    regression = LinearRegression(
        solver="normal", regParam=2 / n_cases, standardization=False
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_N_WEIGHTS
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(train_df)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each case with a non-negative ``predicted_days``, which is 0 if ``model`` is None."""
    scored = (
        examples.withColumn("prediction", F.lit(0.0))
        if model is None
        else model.transform(examples)
    )
    days = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 4)
    return scored.select(CASE, SPLIT, "actual_days", days.alias("predicted_days"))


def evaluate_holdout_error(predictions: DataFrame) -> BaselineComparison:
    """Return the test-set mean absolute error of ln(1 + days) for the model and a training-median baseline."""
    actual = F.log1p("actual_days")
    median = (
        predictions.where(in_split(TRAIN))
        .agg(F.percentile_approx(actual, 0.5))
        .first()[0]
    )
    errors = (
        F.avg(F.abs(predicted - actual))
        for predicted in (F.log1p("predicted_days"), F.lit(median).cast("double"))
    )
    return BaselineComparison(
        *predictions.where(in_split(TEST)).agg(F.count("*"), *errors).first()
    )
