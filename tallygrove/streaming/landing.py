"""Ingest raw spending lines into a typed landing table and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tallygrove.functions.parsing import parse_as, parse_decimal
from tallygrove.schemas import CENTS, EXECUTIONS, LINES
from tallygrove.sources.delimited import SEPARATOR
from tallygrove.spending.totals import INSTITUTION_KEY, has_amounts, money_sum, or_zero
from tallygrove.streaming.runner import start

_LANDED, _REJECTED = "landed", "rejected"
_LANDING_SCHEMA = StructType(
    [*LINES, *EXECUTIONS, StructField("outcome", StringType())]
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add its ``outcome``. Only rejected lines keep their raw text.

    A line is valid if its institution id is an integer and both amounts are numbers that fit the schema. Lines
    are split at every semicolon; amounts may have surrounding spaces, but no commas.
    """

    def parse_field(position: int, field: StructField) -> Column:
        text = F.get("fields", position)
        return (
            parse_decimal(F.trim(text), CENTS)
            if field.dataType == CENTS
            else parse_as(text, field.dataType)
        )

    split_df = lines.withColumn(
        "fields", F.split("line_text", SEPARATOR, len(EXECUTIONS) + 1)
    )
    parsed_df = split_df.withColumns(
        {field.name: parse_field(i, field) for i, field in enumerate(EXECUTIONS)}
    )
    is_valid = F.col(INSTITUTION_KEY).isNotNull() & has_amounts()
    return parsed_df.withColumns(
        {
            "outcome": F.when(is_valid, _LANDED).otherwise(_REJECTED),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    ).select(_LANDING_SCHEMA.names)


class ExecutionLanding:
    """Landing table for parsed executions and quarantined lines.

    Both are partitions of one file sink, so they are committed atomically: even after a crash, each line is
    either in exactly one partition or not yet ingested.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = output_dir
        self._path = f"{output_dir}/lines"

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of archived lines."""
        writer = (
            classify_lines(lines)
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self._path)
        )
        return start(writer, self._folder, interval)

    def executions(self) -> DataFrame:
        """Return the landed rows with the executions schema."""
        return (
            self._stored().filter(F.col("outcome") == _LANDED).select(EXECUTIONS.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file, position and raw text."""
        return self._stored().filter(F.col("outcome") == _REJECTED).select(LINES.names)

    def control_totals(self) -> DataFrame:
        """Return line counts and amount totals of the stored data, per source file."""
        is_landed = F.col("outcome") == _LANDED
        return (
            self._stored()
            .groupBy("file_name")
            .agg(
                F.count_if(is_landed).alias("landed"),
                F.count_if(~is_landed).alias("rejected"),
                or_zero(money_sum(F.when(is_landed, F.col("valor_contrato")))).alias(
                    "contracted"
                ),
                or_zero(money_sum(F.when(is_landed, F.col("valor_total")))).alias(
                    "paid"
                ),
            )
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_LANDING_SCHEMA).parquet(self._path)
