"""Score a stream of prospects with a saved classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrove.jobs.scoring import load_classifier
from tallygrove.streaming.runner import start

_SCORES_SCHEMA = "prospect_id bigint, status string, probability double, prediction int"


class StreamingProspectScores:
    """A scores table to which each incoming prospect is appended exactly once."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = output_dir
        self._path = f"{output_dir}/scores"

    def start(
        self, prospects: DataFrame, model_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring with the current model version. Restart the query to pick up a newer one."""
        scored_df = load_classifier(self._spark, model_dir).score_prospects(prospects)
        return start(
            scored_df.writeStream.format("parquet").option("path", self._path),
            self._folder,
            interval,
        )

    def scores(self) -> DataFrame:
        return self._spark.read.schema(_SCORES_SCHEMA).parquet(self._path)
