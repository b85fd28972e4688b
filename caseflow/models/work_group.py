"""Predict the work group of tasks that have no unit, using the tasks that do as training data.

Naive Bayes needs only token counts per group, so it is trained in one pass over the distinct descriptions,
each weighted by the number of tasks that share it.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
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
from caseflow.operators.work_groups import OFFICIAL_GROUPS, normalize_group
from caseflow.settings import ROW
from caseflow.sources.workspace import materialize

_NUM_HASH_FEATURES = 2**14


def build_task_examples(tasks: DataFrame) -> DataFrame:
    """Return each staged task with its train/test split, its official group (if any) and its feature tokens.

    Tokens include both the full task name and its individual words, which still match when the name has a typo.
    """
    known_group = F.when(F.col("unit").isin(*OFFICIAL_GROUPS), F.col("unit"))
    field_values = {
        "name": F.col("name"),
        "process": canonical_key("proceso_tarea"),
        "stage": canonical_key("agrupacion_sgc"),
    }
    tokens = F.array_union(
        F.array(
            *(
                F.concat(F.lit(f"{field}="), value)
                for field, value in field_values.items()
            )
        ),
        F.split("name", " "),
    )
    normalized_df = tasks.withColumns(
        {"unit": normalize_group("estado_sgc"), "name": canonical_key("tarea_nombre")}
    )
    return normalized_df.select(
        ROW,
        assign_split(known_group).alias(SPLIT),
        known_group.alias("known_group"),
        tokens.alias("tokens"),
    )


def fit(examples: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the training split, or return None if that split is empty."""
    train_df = examples.where(in_split(TRAIN))
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="group", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="count", smoothing=0.1),
    ]
    weighted_df = materialize(
        train_df.groupBy(F.col("known_group").alias("group"), "tokens").count()
    )
    return Pipeline(stages=stages).fit(weighted_df)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return every task with its ``predicted_group`` and ``confidence``. Both are null if ``model`` is None."""
    if model is None:
        scored_df = examples
        predicted_group = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    else:
        scored_df = PipelineModel(model.stages[1:]).transform(examples)
        predicted_group = F.get(
            F.lit(model.stages[0].labels), F.col("prediction").cast("int")
        )
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored_df.select(
        ROW,
        SPLIT,
        "known_group",
        predicted_group.alias("predicted_group"),
        confidence.alias("confidence"),
    )


def evaluate_holdout_accuracy(predictions: DataFrame) -> BaselineComparison:
    """Compare test accuracy with a baseline that always predicts the majority class of the training split."""
    majority_group = (
        predictions.where(in_split(TRAIN)).agg(F.mode("known_group")).first()[0]
    )
    prediction_cols = (F.col("predicted_group"), F.lit(majority_group).cast("string"))
    accuracies = (
        F.avg((F.col("known_group") == prediction).cast("double"))
        for prediction in prediction_cols
    )
    return BaselineComparison(
        *predictions.where(in_split(TEST)).agg(F.count("*"), *accuracies).first()
    )
