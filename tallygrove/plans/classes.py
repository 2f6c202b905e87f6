"""Class balance, train/test splits and baseline metrics for the binary label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.campaign import balancing, evaluation, records
from tallygrove.jobs.splitting import publish_split
from tallygrove.plans import sql
from tallygrove.sources.scratch import scratch_path
from tallygrove.sources.tables import read_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both classes and compute the oversampling ratio for the minority class."""
    return records.class_balance(_read_contacts(spark, data_dir))


CLASS_BALANCE_SQL = f"""
WITH {sql.DICTIONARY_CTE}
SELECT count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label > 1) AS other_rows, (SELECT count(*) FROM bank_contacts) - count(*) AS unusable_rows,
       negatives // nullif(positives, 0) AS ratio, negatives + ratio * positives AS balanced_rows
FROM indexed
"""


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by replicating each minority class record."""
    return balancing.oversample(_read_labelled_contacts(spark, data_dir)).select(
        "record_id", "copy_no", "label"
    )


OVERSAMPLE_MINORITY_SQL = f"""
WITH {sql.LABELLED_CTE}, counted AS (
    SELECT record_id, label, count(*) FILTER (label = 0) OVER () // count(*) OVER (PARTITION BY label) AS copies
    FROM labelled
)
SELECT record_id, unnest(generate_series(1, copies)) AS copy_no, label FROM counted
"""


def split_after_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the oversampled rows 80/20, flagging records that leak into both the training and test sets."""
    return balancing.split_after_oversampling(_read_labelled_contacts(spark, data_dir))


def split_before_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the records 80/20, oversample only the training set and write both sets."""
    return publish_split(_read_contacts(spark, data_dir), scratch_path(spark, "split"))


def threshold_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at each threshold, using the segment's subscription rate as the score."""
    return evaluation.confusion_cells(
        evaluation.segment_sweep(_read_contacts(spark, data_dir))
    )


THRESHOLD_CONFUSION_COUNTS_SQL = f"""
WITH {sql.LABELLED_CTE}, scored AS (
    SELECT label, sum(label) OVER segment AS positives, count(*) OVER segment AS size
    FROM labelled WINDOW segment AS (PARTITION BY poutcome, contact, contact_month)
), swept AS (
    SELECT *, unnest({list(evaluation.THRESHOLD_PCTS)}) AS threshold_pct FROM scored
), cells AS (
    SELECT threshold_pct, label, (100 * positives > threshold_pct * size)::INT AS prediction, 1 AS n FROM swept
    UNION ALL
    SELECT unnest({list(evaluation.THRESHOLD_PCTS)}), *, 0 FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
)
SELECT threshold_pct, label, prediction, sum(n)::BIGINT AS row_count FROM cells GROUP BY ALL
"""


def threshold_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the segment scores at each threshold, and flag the best threshold."""
    return evaluation.class_metrics(
        evaluation.segment_sweep(_read_contacts(spark, data_dir))
    )


THRESHOLD_CLASS_METRICS_SQL = f"""
WITH labels AS (
    SELECT threshold_pct, label, (sum(row_count) OVER (PARTITION BY threshold_pct, label))::BIGINT AS support,
           coalesce(row_count / nullif(sum(row_count) OVER (PARTITION BY threshold_pct, prediction), 0), 0)
               AS class_precision,
           coalesce(row_count / nullif(support, 0), 0) AS class_recall
    FROM ({THRESHOLD_CONFUSION_COUNTS_SQL}) QUALIFY label = prediction
), weighted AS (
    SELECT *, coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1,
           coalesce(sum(f1 * support) OVER threshold / nullif(sum(support) OVER threshold, 0), 0) AS weighted_f1
    FROM labels WINDOW threshold AS (PARTITION BY threshold_pct)
)
SELECT *, rank() OVER (ORDER BY round(weighted_f1, 12) DESC, threshold_pct DESC) = 1 AS is_best FROM weighted
"""


def _read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_contacts")


def _read_labelled_contacts(
    spark: SparkSession, data_dir: str
) -> records.LabelledDataset:
    return records.label_contacts(_read_contacts(spark, data_dir))
