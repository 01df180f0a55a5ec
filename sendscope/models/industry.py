"""Text classifier that suggests a vertical for out-of-vocabulary industry values."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from sendscope.functions.rules import map_lookup
from sendscope.models.evaluation import report_quality
from sendscope.operators.metrics import union_and_sum, union_all
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.versions import Version, VersionedOutput, VersionedTable

HASHED_FEATURES = 2**14

# Character n-grams of this length are more robust to typos and suffixes than whole words.
NGRAM_LENGTH = 4


def _featurize(df: DataFrame) -> DataFrame:
    """Hash the full text's character n-grams to binary features, ignoring case and punctuation."""
    padded = concat(lit(" "), lower("industry_raw"), lit(" "))
    normalized = regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")
    ngrams = regexp_extract_all(normalized, lit(f"(?=(.{{{NGRAM_LENGTH}}}))"))
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    return hasher.transform(df.withColumn("grams", ngrams))


class IndustryModel(VersionedOutput):
    """Persisted multinomial logistic regression that predicts a vertical from `industry_raw`."""

    def train(
        self, reviews: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> IndustryModel:
        """Fit on the vocabulary and `reviews` with valid labels, then commit a new version."""
        version_number = self.next_number()
        folder = self.new_folder()
        known_texts = self.spark.range(1, numPartitions=1).select(
            explode(lit(list(settings.vertical_of_text))).alias("industry_raw")
        )
        vocabulary = known_texts.withColumn(
            "reviewed_industry",
            map_lookup(col("industry_raw"), settings.vertical_of_text),
        )
        labels = {
            vertical: float(index) for index, vertical in enumerate(settings.verticals)
        }
        train_df = (
            union_all([reviews, vocabulary])
            .select(
                "industry_raw",
                map_lookup(col("reviewed_industry"), labels).alias("label"),
            )
            .dropna()
        )
        regression = LogisticRegression(
            family="multinomial",
            regParam=0.003,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        regression.fit(_featurize(train_df)).save(f"{self.root}/{folder}")
        self.commit(
            Version(
                version_number,
                {"regression": folder},
                {"verticals": settings.verticals},
            )
        )
        return self

    def suggest(self, texts: DataFrame) -> DataFrame:
        """Add `suggested_industry` using the saved model. `industry_raw` must be non-null."""
        version = self.current()
        regression = LogisticRegressionModel.load(
            f"{self.root}/{version.folders['regression']}"
        )
        vertical = get(lit(version.layout["verticals"]), col("prediction").cast("int"))
        return regression.transform(_featurize(texts)).select(
            *texts.columns, vertical.alias("suggested_industry")
        )


def suggest_industries(
    leads: DataFrame,
    reviews: DataFrame,
    holdout_start: date,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Suggest a vertical for each unmapped industry value, with the number of affected leads.

    Reviews on or after `holdout_start` are excluded from training and used for evaluation.
    Writes `model`, `suggestions` and `accuracy` under `output_path` and returns the suggestions.
    """
    spark = leads.sparkSession
    is_holdout = col("reviewed_on") >= holdout_start
    model = IndustryModel(spark, f"{output_path}/model").train(
        reviews.filter(~is_holdout), settings
    )

    texts = union_and_sum(
        ["industry_raw"],
        leads.selectExpr("industry_raw", "1 AS lead_count"),
        reviews.select("industry_raw"),
    )
    unmapped = texts.dropna().filter(
        ~col("industry_raw").isin(list(settings.vertical_of_text))
    )
    table = VersionedTable(spark, f"{output_path}/suggestions")
    suggestions = table.overwrite(model.suggest(unmapped)).read()

    holdout_df = reviews.filter(
        is_holdout & col("reviewed_industry").isin(*settings.verticals)
    )
    accuracy = holdout_df.join(suggestions, "industry_raw").agg(
        count("*").alias("held_out_reviews"),
        expr("avg(if(suggested_industry = reviewed_industry, 1, 0)) AS accuracy"),
    )
    report_quality(accuracy, f"{output_path}/accuracy")
    return suggestions
