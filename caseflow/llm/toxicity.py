"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.corpus import deduplicate_by_key
from caseflow.llm.texts import Texts, chunks
from caseflow.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    assign_fold,
    fit_lexicon,
)
from caseflow.llm.training import sample_labelled_docs
from caseflow.operators.batches import Batches, map_batches
from caseflow.sources.workspace import discarding_intermediates, materialize

_CALIBRATION_FOLDS = 2
_TRAINING_PARTITIONS = 4
# Isotonic regression maps whole score ranges to one value. Blending in the raw probability preserves the ranking.
_TIE_BREAK_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, GBT model and calibrator. Single-class labels yield a constant score of ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that a document is toxic, based only on its full text.

        All features are 0 for null or blank text. See :mod:`caseflow.llm` for how IDs, extra columns and empty
        inputs are handled.
        """
        docs = deduplicate_by_key(docs, "doc_id", "text")
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.toxic_share).alias("score"))
        scored = self.calibration.transform(
            _with_raw_score(_with_features(docs, self.lexicon), self.trees)
        )
        return scored.select(
            "doc_id",
            (
                (1 - _TIE_BREAK_WEIGHT) * F.col("fitted")
                + _TIE_BREAK_WEIGHT * F.col("raw")
            ).alias("score"),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_training_rows: int = 20_000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Train a classifier for ``labels[column]`` on a sample of at most ``max_training_rows`` documents.

    The trees are trained on three quarters of the sample and calibrated on the rest. If there are no valid labels,
    every document scores 0.5.
    """
    spark = docs.sparkSession
    with discarding_intermediates(spark):
        sample = materialize(
            sample_labelled_docs(docs, labels, column, max_training_rows)
        )
        toxic_share = sample.agg(F.avg("label")).first()[0]
        if toxic_share in (None, 0, 1):
            return ToxicityModel(0.5 if toxic_share is None else toxic_share)
        lexicon = fit_lexicon(sample, toxic_share)
        examples = materialize(_with_features(sample, lexicon))
        train_df = examples.where(F.col("fold") >= _CALIBRATION_FOLDS)
        # GBTClassifier samples rows per partition, so fixed partitioning makes training reproducible across clusters.
        partition_id = F.pmod(F.hash("doc_id"), F.lit(_TRAINING_PARTITIONS))
        train_df = (examples if train_df.isEmpty() else train_df).repartitionById(
            _TRAINING_PARTITIONS, partition_id
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            maxBins=128,
            stepSize=0.3,
            minInstancesPerNode=3,
        )
        trees = classifier.setSeed(0).fit(train_df.sortWithinPartitions("doc_id"))
        holdout_df = _with_raw_score(
            examples.where(F.col("fold") < _CALIBRATION_FOLDS), trees
        ).select("raw", "label")
        # Anchor points at (0, 0) and (1, 1) keep the calibration curve defined where holdout data is sparse.
        anchors = spark.range(2).select(
            F.col("id").cast("double").alias("raw"), F.col("id").alias("label")
        )
        calibration = IsotonicRegression(featuresCol="raw", predictionCol="fitted").fit(
            holdout_df.unionByName(anchors)
        )
    return ToxicityModel(toxic_share, lexicon, trees, calibration)


def _with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with ``fold`` and a ``features`` vector."""
    docs = docs.withColumn("fold", assign_fold("text"))

    def add_features(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            features = extract_dense_features(
                Texts.of(chunk["text"]), chunk["fold"].to_numpy(), lexicon
            )
            offsets = np.arange(len(chunk) + 1) * len(features)
            values = np.column_stack([*features.values()]).ravel()
            yield chunk.drop_columns("text").append_column(
                "features", pa.ListArray.from_arrays(offsets, values)
            )

    schema = (
        docs.drop("text")
        .withColumn("features", F.lit(None).cast("array<double>"))
        .schema
    )
    return map_batches(docs, add_features, schema).withColumn(
        "features", array_to_vector(F.col("features"))
    )


def _with_raw_score(examples: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(examples).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )
