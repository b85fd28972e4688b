"""Jobs that train and apply predictive models using historical cases."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caseflow.models import case_days, remaining_time, work_group
from caseflow.models.holdout import save_and_reload
from caseflow.operators.staging import stage_tasks
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.sources.workspace import materialize

log = logging.getLogger(__name__)


def remaining_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a case's remaining working time at each task type, based on the transitions in closed cases."""
    return remaining_time.remaining_hours(Inputs(spark, data_dir).timed_tasks)


def predict_case_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and apply a model that predicts a permit's counted working days, and log its holdout error."""
    inputs = Inputs(spark, data_dir)
    examples = materialize(
        case_days.build_case_examples(inputs.case_mart, inputs.places)
    )
    model = case_days.fit(examples)
    if model is not None:
        model = save_and_reload(
            model, f"{resolve_output_dir(spark, out_dir)}/models/case_days"
        )
    predictions = case_days.predict(model, examples)
    log.info("error of ln(1 + days): %s", case_days.evaluate_holdout_error(predictions))
    return predictions


def predict_work_group(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and apply a model that predicts a task's work group, and log its holdout accuracy."""
    tasks = stage_tasks(Inputs(spark, data_dir).table("permit_tasks"))
    examples = materialize(work_group.build_task_examples(tasks))
    model = work_group.fit(examples)
    if model is not None:
        model = save_and_reload(
            model, f"{resolve_output_dir(spark, out_dir)}/models/work_group"
        )
    predictions = work_group.predict(model, examples)
    log.info("accuracy: %s", work_group.evaluate_holdout_accuracy(predictions))
    return predictions
