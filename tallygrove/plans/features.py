"""Data profiling and feature encoding for the campaign data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallygrove.campaign import encoder, portable, profile
from tallygrove.campaign.records import filter_valid_contacts
from tallygrove.jobs import preparation
from tallygrove.plans import sql
from tallygrove.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tallygrove.sources.lines import delivered_files
from tallygrove.sources.scratch import scratch_path
from tallygrove.sources.tables import read_table
from tallygrove.sources.versions import TABLE


def contact_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values per required column, and the training rows dropped solely because of that column."""
    return profile.audit_columns(read_table(spark, data_dir, "bank_contacts"))


CONTACT_COLUMN_AUDIT_SQL = f"""
WITH cells AS (
    SELECT record_id, field, (value + 0)::VARCHAR AS value, NOT coalesce(isfinite(value), false) AS faulty
    FROM {sql.unpivot_fields('bank_contacts', NUMERIC_COLUMNS)}
    UNION ALL
    SELECT record_id, field, value, value IS NULL FROM {sql.unpivot_fields('bank_contacts', (*CATEGORICAL_COLUMNS, 'y'))}
), judged AS (
    SELECT *, sum(faulty::INT) OVER (PARTITION BY record_id) AS fault_count FROM cells
)
SELECT field, count(*) FILTER (faulty AND value IS NULL) AS null_rows,
       count(value) FILTER (faulty) AS non_finite_rows,
       count(*) FILTER (faulty AND fault_count = 1) AS sole_fault_rows,
       count(DISTINCT value) FILTER (NOT faulty) AS distinct_values
FROM (SELECT unnest({[*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, 'y']}) AS field) LEFT JOIN judged USING (field) GROUP BY field
"""


def contact_numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that split each numeric column into 5, 10 or 20 equal-frequency bins."""
    return profile.compute_numeric_quantiles(
        read_table(spark, data_dir, "bank_contacts")
    )


def subscription_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's subscription rate and its lift over the overall rate."""
    return profile.subscription_rates(read_table(spark, data_dir, "bank_contacts"))


SUBSCRIPTION_RATE_BY_CATEGORY_SQL = f"""
WITH {sql.LABELLED_CTE}
SELECT field, value AS category, count(*) AS contact_rows, count(*) FILTER (label = 1) AS positive_rows,
       avg(label) AS positive_rate, positive_rate / nullif((SELECT avg(label) FROM labelled), 0) AS lift
FROM {sql.unpivot_fields('labelled', CATEGORICAL_COLUMNS)} GROUP BY field, value
"""


def prospect_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prospect categories with those seen in the contacts, to detect when the encoder needs refitting."""
    return profile.category_coverage(
        read_table(spark, data_dir, "bank_contacts"),
        read_table(spark, data_dir, "bank_prospects"),
    )


PROSPECT_CATEGORY_COVERAGE_SQL = f"""
WITH {sql.DICTIONARY_CTE}, arrivals AS (
    SELECT field, value AS category, count(*) AS arrived
    FROM {sql.unpivot_fields('bank_prospects', CATEGORICAL_COLUMNS)} WHERE value IS NOT NULL GROUP BY field, value
)
SELECT field, category, coalesce(frequency, 0) AS contact_rows, coalesce(arrived, 0) AS prospect_rows,
       contact_rows / sum(frequency) OVER (PARTITION BY field) AS contact_share,
       prospect_rows / sum(arrived) OVER (PARTITION BY field) AS prospect_share, frequency IS NULL AS unseen
FROM dictionary FULL JOIN arrivals USING (field, category) WHERE field <> 'y'
"""


def prospect_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the random forest's training data and the prospects."""
    return profile.numeric_drift(
        read_table(spark, data_dir, "bank_contacts"),
        read_table(spark, data_dir, "bank_prospects"),
    )


PROSPECT_NUMERIC_DRIFT_SQL = f"""
WITH {sql.DICTIONARY_CTE}, cells AS (
    SELECT field, value, 1 AS contact, 0 AS prospect FROM {sql.unpivot_fields('usable', NUMERIC_COLUMNS)}
    UNION ALL
    SELECT field, value, 0, 1 FROM {sql.unpivot_fields('bank_prospects', NUMERIC_COLUMNS)} WHERE isfinite(value)
), gaps AS (
    SELECT field, value, sum(contact) OVER whole AS contacts, sum(prospect) OVER whole AS prospects,
           abs(sum(contact) OVER so_far * prospects - sum(prospect) OVER so_far * contacts) AS gap
    FROM cells WINDOW whole AS (PARTITION BY field), so_far AS (PARTITION BY field ORDER BY value)
)
SELECT field, contacts::BIGINT AS contact_values, prospects::BIGINT AS prospect_values,
       gap / nullif(contacts * prospects, 0) AS distance, CASE WHEN distance IS NOT NULL THEN value END AS at_value
FROM gaps QUALIFY row_number() OVER (PARTITION BY field ORDER BY gap DESC, value) = 1
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the value-to-index mappings for the categorical columns and the label."""
    return preparation.publish_encoder(
        read_table(spark, data_dir, "bank_contacts"), scratch_path(spark, "encoder")
    )


CATEGORY_INDEX_SQL = f"WITH {sql.DICTIONARY_CTE} SELECT field, category, frequency, category_index FROM dictionary"


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each feature vector index: its source column, category, non-zero count and mean."""
    return encoder.describe_features(
        filter_valid_contacts(read_table(spark, data_dir, "bank_contacts"))
    )


FEATURE_LAYOUT_SQL = f"""
WITH {sql.DICTIONARY_CTE}, numerics AS (
    SELECT unnest(range({len(NUMERIC_COLUMNS)}))::INT AS slot, unnest({list(NUMERIC_COLUMNS)}) AS field
)
SELECT slot, field, NULL::VARCHAR AS category, count(*) FILTER (value <> 0) AS nonzero_rows, avg(value) AS mean_value
FROM numerics LEFT JOIN {sql.unpivot_fields('usable', NUMERIC_COLUMNS)} USING (field) GROUP BY slot, field
UNION ALL
SELECT slot, field, category, frequency, frequency / (SELECT count(*) FROM usable) FROM indicators
"""


def contact_feature_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid contacts as sparse vectors, keeping their record ids."""
    valid_df = filter_valid_contacts(read_table(spark, data_dir, "bank_contacts"))
    return encoder.to_sparse_entries(valid_df, encoder.Encoder.fit(valid_df))


CONTACT_FEATURE_ENTRIES_SQL = f"""
WITH {sql.DICTIONARY_CTE}
SELECT record_id, len(features)::INT AS vector_size,
       list_filter(range(len(features)), lambda slot: features[slot + 1] <> 0)::INT[] AS slots,
       list_filter(features, lambda value: value <> 0) AS slot_values, label
FROM {sql.with_features('indexed')}
"""


def exported_encoder_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the encoder as a standard MLlib pipeline, reload it and list the non-zero features it produces."""
    contacts_df = read_table(spark, data_dir, "bank_contacts")
    encoder_path = scratch_path(spark, "encoder")
    preparation.publish_encoder(contacts_df, encoder_path)
    pipeline_model = PipelineModel.load(
        preparation.export_encoder(spark, encoder_path, scratch_path(spark, "stages"))
    )
    return portable.nonzero_features(filter_valid_contacts(contacts_df), pipeline_model)


EXPORTED_ENCODER_ENTRIES_SQL = f"""
SELECT record_id, unnest(slots) AS slot, unnest(slot_values) AS slot_value FROM ({CONTACT_FEATURE_ENTRIES_SQL})
"""


def encode_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an encoder fitted on the contacts, reload it and encode complete prospects with no unseen categories."""
    encoder_path = scratch_path(spark, "encoder")
    preparation.publish_encoder(
        read_table(spark, data_dir, "bank_contacts"), encoder_path
    )
    prospects_df = read_table(spark, data_dir, "bank_prospects")
    return encoder.encode_prospects(
        prospects_df, preparation.load_encoder(spark, encoder_path)
    )


_IS_KNOWN = " AND ".join(
    f"{name} IN (SELECT category FROM dictionary WHERE field = '{name}')"
    for name in CATEGORICAL_COLUMNS
)

ENCODE_PROSPECTS_SQL = f"""
WITH {sql.DICTIONARY_CTE}, judged AS (
    SELECT prospect_id, features,
           CASE WHEN NOT ({sql.IS_COMPLETE}) THEN 'incomplete' WHEN {_IS_KNOWN} THEN 'ok' ELSE 'unseen' END AS status
    FROM {sql.with_features('bank_prospects')}
)
SELECT prospect_id, status, CASE WHEN status = 'ok' THEN features END AS features FROM judged
"""


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the campaign files and return the saved table of feature vectors and labels."""
    input_path = delivered_files(spark, data_dir, "bank_contact_lines")
    return spark.read.parquet(
        preparation.prepare(spark, input_path, scratch_path(spark, "prepared")).part(
            TABLE
        )
    )


PREPARE_TRAINING_TABLE_SQL = f"""
WITH {sql.PARSED_CONTACTS_CTE}, {sql.build_dictionary_cte('parsed')}
SELECT features, label::DOUBLE AS label FROM {sql.with_features('indexed')}
"""


def publish_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the campaign files as MLlib vectors, and correlate the saved features with each other and the label."""
    input_path = delivered_files(spark, data_dir, "bank_contact_lines")
    return preparation.publish_vectors(
        spark, input_path, scratch_path(spark, "vectors")
    )
