"""Build reports of institutions that were paid more than contracted, from registry and spending files.

Each run writes a new folder named with a prefix and the run timestamp, and fails if that folder already exists.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallygrove.errors import RejectedInputError
from tallygrove.schemas import CENTS, CENTS_TOTAL, NO_ID, WHOLE_UNITS, WHOLE_UNITS_TOTAL
from tallygrove.session import run_concurrently
from tallygrove.sources.delimited import (
    SEPARATOR,
    read_executions,
    read_institutions,
    run_stamp,
    write_report,
)
from tallygrove.sources.lines import read_text_lines
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.spending import reports
from tallygrove.spending.line_checks import (
    validate_institution_lines,
    is_rejected,
    get_rejected_lines,
)
from tallygrove.spending.line_totals import strict_overruns, aggregate_lines

log = logging.getLogger(__name__)

INSTITUTIONS_VIEW = "instituicoes"
EXECUTIONS_VIEW = "execucoes"
PREVIEW_LINES = 10

# Pre-aggregate both sides of the join, which Spark does not do automatically. The REBALANCE hint gives the totals
# their own shuffle before the join; without it, Spark cannot split a skewed join key (an id with very many names).
BY_NAME_SQL = f"""
WITH totals AS (
    SELECT /*+ REBALANCE */ id_instituicao, sum(valor_total - valor_contrato) AS own_overrun
    FROM {EXECUTIONS_VIEW}
    WHERE id_instituicao != {NO_ID}
    GROUP BY id_instituicao
), entries AS (
    SELECT id_instituicao, nome, cnpj, count(*) AS registry_rows
    FROM {INSTITUTIONS_VIEW}
    GROUP BY id_instituicao, nome, cnpj
)
SELECT nome, cnpj, sum(own_overrun * registry_rows) AS overrun
FROM entries NATURAL JOIN totals
GROUP BY nome, cnpj
HAVING overrun > 0
"""


@dataclass(frozen=True)
class WrittenReport:
    """A report's output path, the rows read back from it, and the path of the rejected lines, if any."""

    path: str
    rows: DataFrame
    rejected_path: str | None = None


def register_views(
    spark: SparkSession,
    institutions_path: str,
    executions_path: str,
    amount_type: DecimalType = CENTS,
) -> None:
    """Register the two inputs as the temporary views ``instituicoes`` and ``execucoes``."""
    read_institutions(spark, institutions_path).createOrReplaceTempView(
        INSTITUTIONS_VIEW
    )
    read_executions(spark, executions_path, amount_type).createOrReplaceTempView(
        EXECUTIONS_VIEW
    )


def report_by_name(
    spark: SparkSession,
    institutions_path: str,
    executions_path: str,
    output_prefix: str,
    *,
    use_sql: bool = False,
    keep_cents: bool = False,
    run_time: datetime | None = None,
) -> WrittenReport:
    """Write ``nome,cnpj,overrun`` rows as CSV, parsing both inputs permissively.

    Unless ``keep_cents`` is set, amounts are first rounded to whole units, and those over ten digits are
    ignored. ``use_sql`` runs ``BY_NAME_SQL`` instead of the DataFrame implementation; the results are the same.
    """
    amount_type, total_type = (
        (CENTS, CENTS_TOTAL) if keep_cents else (WHOLE_UNITS, WHOLE_UNITS_TOTAL)
    )
    register_views(spark, institutions_path, executions_path, amount_type)
    if use_sql:
        report_df = spark.sql(BY_NAME_SQL)
    else:
        report_df = reports.by_name(
            spark.table(INSTITUTIONS_VIEW), spark.table(EXECUTIONS_VIEW)
        )
    path = f"{output_prefix}{run_stamp(run_time)}"
    written_df = write_report(
        report_df.withColumn("overrun", F.col("overrun").cast(total_type)), path
    )
    log.info("wrote %s", path)
    return WrittenReport(path, written_df)


def report_by_id(
    spark: SparkSession,
    institutions_path: str,
    executions_path: str,
    output_prefix: str,
    *,
    strict: bool = False,
    run_time: datetime | None = None,
) -> WrittenReport:
    """Write unquoted ``id;overrun;nome`` lines, validating every input line and summing exactly.

    Rejected lines are stored as Parquet, with their occurrence count in ``copies``, in a separate folder with the
    suffix ``_rejected``. With ``strict``, any rejected line fails the job before it writes output.
    """
    path = f"{output_prefix}_{run_stamp(run_time)}"
    rejected_path = None if strict else f"{path}_rejected"
    with ScratchFolder(spark) as scratch:
        # The rejected lines and the report share these materialized tables, so each input is read only once.
        registry, payments = run_concurrently(
            spark,
            lambda: scratch.materialize(
                validate_institution_lines(read_text_lines(spark, institutions_path)),
                "registry",
            ),
            lambda: scratch.materialize(
                aggregate_lines(read_text_lines(spark, executions_path)), "payments"
            ),
        )

        rejected_df = get_rejected_lines(
            registry.withColumn("copies", F.lit(1)),
            payments,
            "file_name",
            "line_text",
            "copies",
        )
        if rejected_path:
            rejected_df.write.mode("errorifexists").parquet(rejected_path)
        elif reject := rejected_df.orderBy("file_name", "line_text").first():
            raise RejectedInputError(
                f"field {reject.field_no} is {reject.reason} in a line of {reject.file_name}: {reject.line_text!r}"
            )

        report_df = reports.join_institution_names(
            strict_overruns(payments).filter(F.col("sign") > 0),
            registry.filter(~is_rejected()),
        )
        report_df.select(F.concat_ws(SEPARATOR, *report_df.columns)).write.mode(
            "errorifexists"
        ).text(path)

    written_df = spark.read.text(path)
    log.info(
        "wrote %s, for example:\n%s",
        path,
        "\n".join(row.value for row in written_df.take(PREVIEW_LINES)),
    )
    fields = F.split("value", SEPARATOR)
    columns = [
        fields[index].cast(field.dataType).alias(field.name)
        for index, field in enumerate(report_df.schema)
    ]
    return WrittenReport(path, written_df.select(columns), rejected_path)
