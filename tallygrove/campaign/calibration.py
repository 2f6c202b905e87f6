"""Calibrate forest scores inflated by oversampling into probabilities that sum to the expected subscription count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.sources.filesystem import StorePath
from tallygrove.sources.versions import Version

CALIBRATION = "calibration"


@dataclass(frozen=True)
class Calibration:
    """Isotonic regression of labels on scores. ``curve`` is None if there were no labelled rows to fit on."""

    curve: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit on the ``probability`` and ``label`` of records held out from the forest's training set."""
        if scored.isEmpty():
            return cls(None)
        points = scored.groupBy("probability").agg(
            F.avg("label").alias("label"), F.count("*").alias("weight")
        )
        regression = IsotonicRegression(
            featuresCol="probability", weightCol="weight", predictionCol="chance"
        )
        return cls(regression.fit(points))

    @classmethod
    def load(cls, spark: SparkSession, version: Version) -> Calibration:
        path = version.part(CALIBRATION)
        return cls(
            IsotonicRegressionModel.load(path)
            if StorePath(spark, path).exists()
            else None
        )

    def save(self, version: Version) -> None:
        if self.curve:
            self.curve.save(version.part(CALIBRATION))

    def with_chances(self, scored: DataFrame) -> DataFrame:
        """Add the calibrated probability as ``chance``, which is null if the score or curve is missing.

        Values are linearly interpolated between the fitted scores and clamped outside their range.
        """
        if self.curve is None:
            return scored.withColumn("chance", F.lit(None).cast("double"))
        has_score = F.col("has_score")
        filled = scored.withColumn(
            "has_score", F.col("probability").isNotNull()
        ).fillna({"probability": 0.0})
        masked_cols = {
            name: F.when(has_score, F.col(name)) for name in ("probability", "chance")
        }
        return self.curve.transform(filled).withColumns(masked_cols).drop("has_score")
