"""Export an encoder as standard MLlib stages, so Spark applications in any language can use it without this library."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygrove.campaign.encoder import Encoder
from tallygrove.campaign.records import RECORD_ID
from tallygrove.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, OUTCOME_COLUMN

HANDLE_INVALID = ("error", "skip")

# MLlib names each one-hot feature after its value and rejects empty names, so all values get a prefix.
_PREFIX = "="


def as_mllib_stages(
    spark: SparkSession, encoder: Encoder, handle_invalid: str = "error"
) -> PipelineModel:
    """Build a pipeline model that adds the encoder's ``features`` as a vector, plus ``label`` if the outcome is present.

    Building it does not read any contacts. ``handle_invalid`` controls how rows with a null, an unseen
    category or a non-finite number are handled: ``error`` or ``skip``.
    """
    if handle_invalid not in HANDLE_INVALID:
        raise ValueError(
            f"handle_invalid is one of {HANDLE_INVALID}, not {handle_invalid!r}"
        )
    varying_fields = encoder.varying_categories()
    prefixed_sql = ", ".join(
        f"concat('{_PREFIX}', {field}) AS {field}_value"
        for field in CATEGORICAL_COLUMNS
    )
    finite_sql = ", ".join(
        f"if(abs({field}) < double('Infinity'), {field}, NULL) AS {field}_value"
        for field in NUMERIC_COLUMNS
    )
    numeric_cols = [f"{field}_value" for field in NUMERIC_COLUMNS]
    one_hot_cols = [f"{field}_indicators" for field in varying_fields]
    one_hot = OneHotEncoder(
        inputCols=[f"{field}_index" for field in varying_fields],
        outputCols=one_hot_cols,
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {prefixed_sql}, {finite_sql} FROM __THIS__"
        ),
        StringIndexer(
            inputCols=[f"{field}_value" for field in CATEGORICAL_COLUMNS],
            outputCols=[f"{field}_index" for field in CATEGORICAL_COLUMNS],
            handleInvalid=handle_invalid,
        ),
        # An unseen outcome gets the next unused label, which is excluded from training.
        StringIndexer(inputCol=OUTCOME_COLUMN, outputCol="label", handleInvalid="keep"),
        *([one_hot] if varying_fields else []),
        VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols],
            outputCol="features",
            handleInvalid=handle_invalid,
        ),
    ]
    return Pipeline(stages=stages).fit(_build_indexer_training_rows(spark, encoder))


def nonzero_features(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply ``model`` and return one row per record and non-zero ``slot`` of its feature vector."""
    entries = model.transform(df).select(
        RECORD_ID, F.posexplode(vector_to_array("features")).alias("slot", "slot_value")
    )
    return entries.filter(F.col("slot_value") != 0)


def _build_indexer_training_rows(spark: SparkSession, encoder: Encoder) -> DataFrame:
    """Build a small dataset with the contacts' frequency ranking, so ``StringIndexer`` reproduces the encoder's indices."""
    frequency_rank = F.dense_rank().over(
        Window.partitionBy("field").orderBy("frequency")
    )
    entries = encoder.dictionary(spark).withColumn("times", frequency_rank)
    category_cols = [
        F.when(F.col("field") == field, F.col("category")).alias(field)
        for field in (*CATEGORICAL_COLUMNS, OUTCOME_COLUMN)
    ]
    df = entries.select(*category_cols, F.explode(F.sequence(F.lit(1), "times")))
    return df.withColumns(dict.fromkeys(NUMERIC_COLUMNS, F.lit(0.0)))
