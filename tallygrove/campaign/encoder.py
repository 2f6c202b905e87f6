"""Encode customers as feature vectors.

Each categorical column is indexed from 0 by descending frequency. A vector holds the unscaled numeric columns,
followed by the one-hot encoded categorical columns, each with its last value dropped. This is the layout of MLlib's
``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler``, produced here by one projection of built-in
expressions. Unlike those stages, it accepts empty strings and categorical columns with a single value.

The most frequent values of each field are inlined in the query plan. For high-cardinality fields, the remaining
values are looked up by joining with the category index table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallygrove.campaign.records import RECORD_ID, are_fields_valid
from tallygrove.errors import SetupError
from tallygrove.functions.constants import map_lookup
from tallygrove.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, OUTCOME_COLUMN
from tallygrove.sources.filesystem import StorePath
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.sources.tables import create_small_table
from tallygrove.sources.versions import Version

ENCODER = "encoder"

MAX_PLAN_VALUES = 1_000
# Looking up precomputed one-hot vectors is fastest, but the lookup table grows quadratically with cardinality.
MAX_READY_MADE_INDICATORS = 100

_FIELDS = (*CATEGORICAL_COLUMNS, OUTCOME_COLUMN)
_DICTIONARY = "field string, category string, frequency bigint, category_index int"
_NO_SLOT = -1


def count_category_frequencies(df: DataFrame) -> DataFrame:
    """Count the ``frequency`` of each categorical and outcome value in a single pass over valid rows."""
    unpivoted = df.unpivot([], _FIELDS, "field", "category")
    return unpivoted.groupBy("field", "category").agg(F.count("*").alias("frequency"))


def build_category_index(df: DataFrame) -> DataFrame:
    """Return ``count_category_frequencies`` with each value's index. The window runs over one row per value."""
    frequency_window = Window.partitionBy("field").orderBy(
        F.desc("frequency"), "category"
    )
    return count_category_frequencies(df).withColumn(
        "category_index", F.row_number().over(frequency_window) - 1
    )


@dataclass(frozen=True)
class Encoder:
    """Fitted category indexes for the categorical columns and the outcome.

    ``frequencies`` holds up to ``MAX_PLAN_VALUES`` values per field in index order, and ``sizes`` holds each field's
    cardinality. If any field is truncated, ``stored`` is the full output of ``build_category_index``.
    """

    frequencies: dict[str, dict[str, int]]
    sizes: dict[str, int]
    stored: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame) -> Encoder:
        """Fit the encoder on valid rows."""
        inline_encoder = cls._if_few(count_category_frequencies(df))
        return inline_encoder or cls._from_table(
            ScratchFolder(df.sparkSession).materialize(
                build_category_index(df), ENCODER
            )
        )

    @staticmethod
    def is_saved(spark: SparkSession, version: Version) -> bool:
        return StorePath(spark, version.part(ENCODER)).exists()

    @classmethod
    def load(cls, spark: SparkSession, version: Version) -> Encoder:
        if not cls.is_saved(spark, version):
            raise SetupError(f"{version.path} holds no encoder")
        index_df = spark.read.schema(_DICTIONARY).parquet(version.part(ENCODER))
        return cls._if_few(index_df) or cls._from_table(index_df)

    @classmethod
    def _if_few(cls, frequency_df: DataFrame) -> Encoder | None:
        entries = frequency_df.take(MAX_PLAN_VALUES + 1)
        if len(entries) > MAX_PLAN_VALUES:
            return None
        frequencies = _group_by_field(entries)
        return cls(
            frequencies, {field: len(values) for field, values in frequencies.items()}
        )

    @classmethod
    def _from_table(cls, index_df: DataFrame) -> Encoder:
        most_frequent = index_df.filter(
            F.col("category_index") < MAX_PLAN_VALUES
        ).collect()
        return cls(
            _group_by_field(most_frequent),
            dict(index_df.groupBy("field").count().collect()),
            index_df,
        )

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return the full category index, in the same format as ``build_category_index``."""
        if self.stored is not None:
            return self.stored
        entries = [
            (field, category, frequency, index)
            for field, values in self.frequencies.items()
            for index, (category, frequency) in enumerate(values.items())
        ]
        return create_small_table(spark, entries, _DICTIONARY)

    def save(self, spark: SparkSession, version: Version) -> None:
        version.store(self.dictionary(spark), ENCODER)

    def values(self, field: str) -> list[str]:
        return list(self.frequencies[field])

    def varying_categories(self) -> list[str]:
        """Return the categorical columns with more than one value; the others get no one-hot slots."""
        return [field for field in CATEGORICAL_COLUMNS if self.sizes[field] > 1]

    @property
    def layout(self) -> dict[str, range]:
        """The range of feature vector slots for each field."""
        offsets = accumulate(
            [0, *(1 for _ in NUMERIC_COLUMNS), *map(self._width, CATEGORICAL_COLUMNS)]
        )
        return {
            field: range(*bounds)
            for field, bounds in zip(
                (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS), pairwise(offsets), strict=True
            )
        }

    @property
    def width(self) -> int:
        return len(NUMERIC_COLUMNS) + sum(map(self._width, CATEGORICAL_COLUMNS))

    def indicator_slots(self, spark: SparkSession) -> DataFrame:
        """Return the ``slot``, ``field``, ``category`` and ``frequency`` of each one-hot feature."""
        layout = {
            field: [slots.start, slots.stop] for field, slots in self.layout.items()
        }
        bounds = map_lookup("field", layout, "array<int>")
        slots_df = self.dictionary(spark).withColumn(
            "slot", bounds[0] + F.col("category_index")
        )
        return slots_df.filter(F.col("slot") < bounds[1]).select(
            "slot", "field", "category", "frequency"
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return each vector ``slot`` with its ``field`` and ``category`` (null for numeric features)."""
        numerics = create_small_table(
            spark, enumerate(NUMERIC_COLUMNS), "slot int, field string"
        )
        return numerics.unionByName(
            self.indicator_slots(spark).drop("frequency"), allowMissingColumns=True
        )

    def indexed(
        self, df: DataFrame, fields: tuple[str, ...] = CATEGORICAL_COLUMNS
    ) -> DataFrame:
        """Left-join the indices of any rare values of ``fields``, as required by this encoder's column expressions."""
        for field in filter(self._has_rare_values, fields):
            rare_values = self.stored.filter(
                (F.col("field") == field) & (F.col("category_index") >= MAX_PLAN_VALUES)
            )
            df = df.join(
                rare_values.select("category", "category_index").toDF(
                    field, f"_{field}_index"
                ),
                field,
                "left",
            )
        return df

    def with_features(self, df: DataFrame) -> DataFrame:
        return self.indexed(df).select(*df.columns, self.features())

    def features(self, keep_unknown: bool = True) -> Column:
        """Build the ``features`` column, an array of doubles, for a DataFrame returned by ``indexed``.

        An unseen value is encoded as all zeros; if ``keep_unknown`` is false, it makes the whole array null.
        """
        blocks = [F.array(*NUMERIC_COLUMNS)]
        for field in CATEGORICAL_COLUMNS:
            one_hot = self._indicators(field)
            zeros = F.expr(f"array_repeat(0D, {self._width(field)})")
            blocks.append(F.coalesce(one_hot, zeros) if keep_unknown else one_hot)
        return F.concat(*blocks).alias("features", metadata=self._attributes())

    def nonzero_entries(self) -> list[Column]:
        """Return the sparse ``slots`` and ``slot_values`` columns without building the dense vector."""
        slots = [
            F.when(F.col(field) != 0, slot).otherwise(_NO_SLOT)
            for slot, field in enumerate(NUMERIC_COLUMNS)
        ]
        for field in self.varying_categories():
            field_slots = self.layout[field]
            slots.append(
                F.coalesce(
                    field_slots.start
                    + F.nullif(self._index(field), F.lit(len(field_slots))),
                    F.lit(_NO_SLOT),
                )
            )
        nonzero_slots = F.array_remove(F.array(*slots), _NO_SLOT)
        numeric_values = F.array_remove(F.array(*NUMERIC_COLUMNS), 0.0)
        ones = F.array_repeat(
            F.lit(1.0), F.size(nonzero_slots) - F.size(numeric_values)
        )
        return [
            nonzero_slots.alias("slots"),
            F.concat(numeric_values, ones).alias("slot_values"),
        ]

    def label(self) -> Column:
        """Return the outcome's index as the ``label`` column. Rarer spellings of the outcome get labels above 1."""
        return self._index(OUTCOME_COLUMN).alias("label")

    def _has_rare_values(self, field: str) -> bool:
        return self.sizes[field] > len(self.frequencies[field])

    def _index(self, field: str) -> Column:
        inline_index = map_lookup(
            field,
            {value: index for index, value in enumerate(self.frequencies[field])},
            "int",
        )
        return (
            F.coalesce(f"_{field}_index", inline_index)
            if self._has_rare_values(field)
            else inline_index
        )

    def _width(self, field: str) -> int:
        return max(self.sizes[field] - 1, 0)

    def _indicators(self, field: str) -> Column:
        """One-hot encode ``field``, returning null for values that have no index."""
        width = self._width(field)
        if width <= MAX_READY_MADE_INDICATORS and not self._has_rare_values(field):
            values = enumerate(self.frequencies[field])
            one_hot_vectors = {
                value: [float(slot == index) for slot in range(width)]
                for index, value in values
            }
            return map_lookup(field, one_hot_vectors, "array<double>")
        zero = F.lit(0.0)
        padded = F.concat(
            F.array_repeat(zero, self._index(field)),
            F.array(F.lit(1.0)),
            F.array_repeat(zero, width),
        )
        return F.slice(padded, 1, width)

    def _attributes(self) -> dict[str, Any]:
        """Build the MLlib column metadata that names each feature and marks it as numeric or binary."""
        layout = self.layout
        attributes = {
            "numeric": [
                {"idx": layout[field].start, "name": field} for field in NUMERIC_COLUMNS
            ],
            "binary": [],
        }
        for field in CATEGORICAL_COLUMNS:
            values = self.values(field)
            for index, slot in enumerate(layout[field]):
                name = (
                    f"{field}={values[index]}"
                    if index < len(values)
                    else f"{field}#{index}"
                )
                attributes["binary"].append({"idx": slot, "name": name})
        nonempty_attrs = {
            attr_type: entries for attr_type, entries in attributes.items() if entries
        }
        return {"ml_attr": {"attrs": nonempty_attrs, "num_attrs": self.width}}


def _group_by_field(entries: list[Row]) -> dict[str, dict[str, int]]:
    frequencies: dict[str, dict[str, int]] = {field: {} for field in _FIELDS}
    for entry in sorted(entries, key=lambda entry: (-entry.frequency, entry.category)):
        frequencies[entry.field][entry.category] = entry.frequency
    return frequencies


def build_training_table(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode valid rows as ``features`` and ``label``."""
    return encoder.indexed(df, _FIELDS).select(
        encoder.features(), encoder.label().cast("double").alias("label")
    )


def encode_prospects(prospects: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode prospects with a ``status`` of ``incomplete``, ``unseen`` (unknown category) or ``ok``, checked in that order.

    ``features`` is null unless the status is ``ok``.
    """
    is_complete = F.col("complete")
    encoded = (
        encoder.indexed(prospects)
        .withColumn(
            "complete", are_fields_valid(*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
        )
        .withColumn(
            "features", F.when(is_complete, encoder.features(keep_unknown=False))
        )
    )
    status = (
        F.when(~is_complete, "incomplete")
        .when(F.col("features").isNull(), "unseen")
        .otherwise("ok")
    )
    return encoded.select("prospect_id", status.alias("status"), "features")


def to_sparse_entries(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode each record in sparse form, as its non-zero ``slots`` and their ``slot_values``."""
    vector_size = F.lit(encoder.width).alias("vector_size")
    return encoder.indexed(df, _FIELDS).select(
        RECORD_ID, vector_size, *encoder.nonzero_entries(), encoder.label()
    )


def describe_features(df: DataFrame) -> DataFrame:
    """Fit an encoder on valid rows and return the non-zero count and mean of each feature."""
    spark = df.sparkSession
    row_count, *stats = df.selectExpr(
        "count(*)",
        *(f"struct(count_if({field} != 0), avg({field}))" for field in NUMERIC_COLUMNS),
    ).first()
    numerics = [
        (slot, field, None, *stats[slot]) for slot, field in enumerate(NUMERIC_COLUMNS)
    ]
    indicators = (
        Encoder.fit(df)
        .indicator_slots(spark)
        .withColumn("mean", F.col("frequency") / max(row_count, 1))
    )
    schema = "slot int, field string, category string, nonzero_rows bigint, mean_value double"
    return create_small_table(spark, numerics, schema).union(indicators)
