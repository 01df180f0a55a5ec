"""A persisted logistic regression model for binary outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from sendscope.session import map_concurrently
from sendscope.sources.scratch import ScratchDir
from sendscope.sources.versions import Version, VersionedOutput

# Feature hashing needs no vocabulary, so a source unseen during training has no effect.
HASHED_FEATURES = 2**14

# Prior standard deviation of the coefficients, in log-odds. Regularises rare feature values.
PRIOR_SIGMA = 0.3

# Scores are clipped this far from 0 and 1 to keep the log loss finite.
PROBABILITY_EPSILON = 1e-9

DEFAULT_PROBABILITY = 0.5


class SegmentedLogisticModel(VersionedOutput):
    """One logistic regression per segment, trained on categorical features."""

    def train(
        self,
        examples: DataFrame,
        features: Sequence[str],
        label_col: str,
        segment: str = "'all'",
    ) -> SegmentedLogisticModel:
        """Fit and publish a new version. `segment` is a low-cardinality column or SQL expression.

        Identical examples are aggregated and weighted by their count. This is equivalent to fitting
        the raw rows, but the cost of the fit does not grow with the row count. A segment with only
        one class falls back to its smoothed base rate.
        """
        version_number = self.next_number()
        parent_dir = self.new_folder()
        with ScratchDir(self.spark) as scratch:
            weighted_examples = scratch.materialize(
                examples.groupBy(
                    expr(segment).alias("_segment"),
                    col(label_col).cast("double").alias("_label"),
                    *features,
                ).count()
            )
            segments = (
                weighted_examples.groupBy(col("_segment").alias("name"))
                .agg(
                    F.sum("count").alias("rows"),
                    expr("sum(count * _label) AS positives"),
                )
                .collect()
            )
            trainable = [row for row in segments if 0 < row.positives < row.rows]
            model_dirs = {
                row.name: f"{parent_dir}/{i}" for i, row in enumerate(trainable)
            }

            def fit_segment(row: Row) -> None:
                regression = LogisticRegression(
                    featuresCol="_features",
                    labelCol="_label",
                    weightCol="count",
                    regParam=1 / (PRIOR_SIGMA**2 * row.rows),
                    standardization=False,
                    tol=1e-5,
                )
                segment_df = weighted_examples.filter(col("_segment") == row.name)
                regression.fit(_hash_features(segment_df, features)).save(
                    f"{self.root}/{model_dirs[row.name]}"
                )

            map_concurrently(self.spark, fit_segment, trainable)
        metadata = {
            "features": list(features),
            "segment": segment,
            "base_rates": {
                row.name: (row.positives + 0.5) / (row.rows + 1) for row in segments
            },
        }
        self.commit(Version(version_number, model_dirs, metadata))
        return self

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's predicted probability as `output_col`, without a shuffle."""
        version = self.current()
        segment = expr(version.layout["segment"])
        probabilities = {
            key: lit(rate) for key, rate in version.layout["base_rates"].items()
        }
        paths = [f"{self.root}/{model_dir}" for model_dir in version.folders.values()]
        models = map_concurrently(self.spark, LogisticRegressionModel.load, paths)

        scored = _hash_features(df, version.layout["features"])
        for i, (key, model) in enumerate(zip(version.folders, models, strict=True)):
            prob_col = f"_chances_{i}"
            model.setProbabilityCol(prob_col).setRawPredictionCol("").setPredictionCol(
                ""
            )
            scored, probabilities[key] = (
                model.transform(scored),
                vector_to_array(col(prob_col))[1],
            )

        cases = [
            when(segment == key, probability)
            for key, probability in probabilities.items()
        ]
        probability = coalesce(*cases, lit(DEFAULT_PROBABILITY))
        clipped = least(
            greatest(probability, lit(PROBABILITY_EPSILON)),
            lit(1 - PROBABILITY_EPSILON),
        )
        return scored.select(*df.columns, clipped.alias(output_col))


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="_features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(df)
