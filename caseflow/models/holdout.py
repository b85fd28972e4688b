"""Assign cases to train, test and score-only splits."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from caseflow.settings import CASE
from caseflow.sources.snapshots import VersionManager

SPLIT = "split_name"
TRAIN, TEST, SCORE = "train", "test", "score"
_HOLDOUT_MODULUS = 5


class BaselineComparison(NamedTuple):
    """A test-set metric for the model and for a constant baseline. Both are None if the test set is empty."""

    n_test: int
    model: float | None
    baseline: float | None


def assign_split(label: Column) -> Column:
    """Assign each row to a split, holding out whole cases to prevent leakage. Unlabelled rows are score-only."""
    return (
        F.when(label.isNull(), SCORE)
        .when(F.col(CASE) % _HOLDOUT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col(SPLIT) == name


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save and reload a model so that current and future scoring runs use the same persisted artifact."""
    with VersionManager(SparkSession.active(), path).replacement() as staged_version:
        model.save(staged_version.folder)
    return PipelineModel.load(staged_version.folder)
