"""Process execution revisions, which may arrive late, duplicated or out of order.

The *latest* revision of an execution is chosen by timestamp, breaking ties by the higher revision id. It
replaces all original rows of that execution. Taking a maximum is order-independent and idempotent, so
revisions can be batched arbitrarily and safely replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrove.schemas import EXECUTION_REVISIONS, EXECUTIONS
from tallygrove.spending.totals import (
    INSTITUTION_KEY,
    eligible_executions,
    money_sum,
    or_zero,
)

EXECUTION_KEY = "id_execucao"

_REVISION_ORDER_COLUMNS = ("revised_at", "revision_id")
# STATE is an execution plus its revision metadata (null if unrevised); CONTRIBUTION is the subset needed for totals.
STATE = StructType(
    [*EXECUTIONS, *(EXECUTION_REVISIONS[name] for name in _REVISION_ORDER_COLUMNS)]
)
CONTRIBUTION = StructType(
    [
        STATE[name]
        for name in (
            EXECUTION_KEY,
            INSTITUTION_KEY,
            "valor_contrato",
            "valor_total",
            *_REVISION_ORDER_COLUMNS,
        )
    ]
)


def find_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions with a null execution id."""
    return revisions.filter(F.col(EXECUTION_KEY).isNull())


def to_initial_state(executions: DataFrame) -> DataFrame:
    """Convert original executions to the ``STATE`` schema, with null revision metadata."""
    return executions.withColumns(
        {
            name: F.lit(None).cast(STATE[name].dataType)
            for name in _REVISION_ORDER_COLUMNS
        }
    ).select(STATE.names)


def get_latest_revisions(revisions: DataFrame, state: DataFrame) -> DataFrame:
    """Return each execution's latest revision from ``revisions`` and ``state``, with the columns of ``state``."""
    candidates = revisions.select(state.columns).union(
        state.filter(F.col("revision_id").isNotNull())
    )
    latest_revision = F.max_by(
        F.struct(*state.columns), F.struct(*_REVISION_ORDER_COLUMNS)
    )
    return (
        candidates.groupBy(EXECUTION_KEY)
        .agg(latest_revision.alias("winner"))
        .select("winner.*")
    )


def compute_totals_delta(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Compute the delta to apply to ``institution_totals`` when ``added`` rows replace ``removed`` rows."""

    def add_sign(df: DataFrame, sign: int) -> DataFrame:
        return eligible_executions(df).select(
            INSTITUTION_KEY, "difference", F.lit(sign).alias("sign")
        )

    deltas = (
        add_sign(added, 1)
        .union(add_sign(removed, -1))
        .groupBy(INSTITUTION_KEY)
        .agg(
            F.sum("sign").alias("execution_rows"),
            money_sum(F.col("difference") * F.col("sign")).alias("overrun"),
        )
    )
    return deltas.filter("execution_rows != 0 OR overrun != 0")


def classify_report_changes(previous_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Classify the report changes caused by ``deltas`` as ``entered``, ``left`` or ``changed`` for each id."""
    joined = deltas.select(INSTITUTION_KEY, F.col("overrun").alias("change")).join(
        previous_totals, INSTITUTION_KEY, "left"
    )
    overrun_before = or_zero("overrun")
    overrun_after = overrun_before + F.col("change")
    change_type = (
        F.when(overrun_before <= 0, "entered")
        .when(overrun_after <= 0, "left")
        .otherwise("changed")
    )
    return joined.filter(
        (overrun_before != overrun_after)
        & (F.greatest(overrun_before, overrun_after) > 0)
    ).select(
        INSTITUTION_KEY,
        overrun_before.alias("overrun_before"),
        overrun_after.alias("overrun_after"),
        change_type.alias("movement"),
    )
