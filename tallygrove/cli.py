"""Command-line interface with subcommands for batch jobs, streams and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallygrove.campaign.portable import HANDLE_INVALID
from tallygrove.catalog import named_queries
from tallygrove.errors import TallygroveError
from tallygrove.jobs import (
    history,
    loading,
    overrun_reports,
    preparation,
    promotion,
    revisions,
    scoring,
    splitting,
    training,
)
from tallygrove.schemas import (
    BANK_CONTACTS,
    BANK_PROSPECTS,
    EXECUTION_REVISIONS,
    EXECUTIONS,
    INSTITUTIONS,
    LINES,
)
from tallygrove.session import build_session
from tallygrove.sources.editions import EditionStore, get_attachments
from tallygrove.sources.tables import read_parquet
from tallygrove.sources.versions import VersionedFolder, publish_table
from tallygrove.streaming.landing import ExecutionLanding
from tallygrove.streaming.overruns import (
    StreamingMonthlyTotals,
    StreamingReportByName,
    StreamingRevisedReport,
)
from tallygrove.streaming.runner import read_stream, await_termination
from tallygrove.streaming.scoring import StreamingProspectScores

log = logging.getLogger("tallygrove")


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a named query over a data folder."""
    result_df = named_queries()[name].run(spark, data_dir)
    return publish_table(result_df, output) if output else result_df


def split(
    spark: SparkSession, contacts_path: str, output_folder: str, seed: int
) -> DataFrame:
    """Split typed contacts 80/20, and publish the balanced training set and the test set."""
    return splitting.publish_split(
        read_parquet(spark, contacts_path, BANK_CONTACTS), output_folder, seed
    )


def train_untuned(
    spark: SparkSession, contacts_path: str, model_folder: str, seed: int
) -> None:
    """Fit an encoder and forest on typed contacts with default hyperparameters, and save them."""
    scoring.publish_classifier(
        read_parquet(spark, contacts_path, BANK_CONTACTS), model_folder, seed=seed
    )


def train_leak_free(
    spark: SparkSession, contacts_path: str, model_folder: str, seed: int
) -> DataFrame:
    """Tune and save an encoder and forest from typed contacts, holding out the test set to avoid leakage."""
    return training.train_leak_free(
        read_parquet(spark, contacts_path, BANK_CONTACTS), model_folder, seed=seed
    )


def train_calibrated(
    spark: SparkSession, contacts_path: str, model_folder: str, seed: int
) -> DataFrame:
    """Fit and save an encoder and forest, with a calibration that maps scores to probabilities."""
    return scoring.publish_calibrated(
        read_parquet(spark, contacts_path, BANK_CONTACTS), model_folder, seed
    )


def retrain(
    spark: SparkSession, contacts_path: str, model_folder: str, seed: int
) -> DataFrame:
    """Tune a new forest and promote it if it outperforms the serving model on the latest contacts."""
    return promotion.retrain_and_promote(
        read_parquet(spark, contacts_path, BANK_CONTACTS), model_folder, seed=seed
    )


def export_rules(
    spark: SparkSession, contacts_path: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Publish a saved forest as decision rules, with counts of the contacts that match each rule."""
    return scoring.publish_rules(
        read_parquet(spark, contacts_path, BANK_CONTACTS), model_folder, output_folder
    )


def score(
    spark: SparkSession, prospects_path: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Score prospects with a saved encoder and forest, and publish a ranked call list."""
    return scoring.publish_call_list(
        read_parquet(spark, prospects_path, BANK_PROSPECTS), model_folder, output_folder
    )


def stream_landing(
    spark: SparkSession, lines_path: str, output_folder: str, interval: str | None
) -> DataFrame:
    """Ingest a stream of spending lines into a typed table and quarantine the invalid ones."""
    landing = ExecutionLanding(spark, output_folder)
    await_termination(landing.start(read_stream(spark, lines_path, LINES), interval))
    return landing.control_totals()


def stream_by_name(
    spark: SparkSession,
    institutions_path: str,
    executions_path: str,
    output_folder: str,
    interval: str | None,
) -> DataFrame:
    """Update the overrun report by name from a stream of executions."""
    job = StreamingReportByName(spark, output_folder)
    institutions = read_parquet(spark, institutions_path, INSTITUTIONS)
    await_termination(
        job.start(
            read_stream(spark, executions_path, EXECUTIONS), institutions, interval
        )
    )
    return job.report()


def stream_by_month(
    spark: SparkSession, executions_path: str, output_folder: str, interval: str | None
) -> DataFrame:
    """Update totals per signing month from a stream of executions."""
    job = StreamingMonthlyTotals(spark, output_folder)
    await_termination(
        job.start(read_stream(spark, executions_path, EXECUTIONS), interval)
    )
    return job.report()


def stream_revisions(
    spark: SparkSession,
    executions_path: str,
    revisions_path: str,
    output_folder: str,
    interval: str | None,
) -> DataFrame:
    """Update overruns per institution from a stream of revisions."""
    job = StreamingRevisedReport(spark, executions_path, output_folder)
    await_termination(
        job.start(read_stream(spark, revisions_path, EXECUTION_REVISIONS), interval)
    )
    return job.report()


def stream_scores(
    spark: SparkSession,
    prospects_path: str,
    model_folder: str,
    output_folder: str,
    interval: str | None,
) -> DataFrame:
    """Score a stream of prospects with a saved encoder and forest."""
    job = StreamingProspectScores(spark, output_folder)
    await_termination(
        job.start(
            read_stream(spark, prospects_path, BANK_PROSPECTS), model_folder, interval
        )
    )
    return job.scores()


def versions(spark: SparkSession, output_folder: str, keep: int) -> None:
    """Print the current version of an output, and the stale versions that can be removed."""
    if get_attachments(spark, output_folder):
        current_path = output_folder
        stale_paths = EditionStore(spark, output_folder, keep).stale()
    else:
        folder = VersionedFolder(spark, output_folder)
        current_path = folder.require().path
        stale_paths = folder.stale()
    print("current", current_path)
    for path in stale_paths:
        print("stale", path)


_OPTIONS: dict[str, dict[str, Any]] = {
    "strict": {
        "action": "store_true",
        "help": "stop at rejected input instead of setting it aside",
    },
    "append": {
        "action": "store_true",
        "help": "add a delivery to a table that streams can follow",
    },
    "keep": {
        "type": int,
        "default": history.RETAINED_VERSIONS,
        "help": "how many of the newest editions to keep",
    },
    "use_sql": {"action": "store_true", "help": "run the report as a SQL statement"},
    "keep_cents": {
        "action": "store_true",
        "help": "do not round amounts to whole units",
    },
    "seed": {
        "type": int,
        "default": training.SEED,
        "help": "seed of the splits and the forest",
    },
    "handle_invalid": {
        "choices": HANDLE_INVALID,
        "default": "error",
        "help": "for nulls and unknown values",
    },
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "output": {"help": "publish the result in this folder"},
}

_COMMANDS: dict[str, Callable[..., Any]] = {
    "report-by-name": overrun_reports.report_by_name,
    "report-by-id": overrun_reports.report_by_id,
    "load-institutions": loading.load_institutions,
    "load-executions": loading.load_executions,
    "load-contacts": loading.load_contacts,
    "load-lines": loading.load_lines,
    "merge-revisions": revisions.merge_revisions,
    "refresh-totals": revisions.refresh_totals,
    "record-history": history.record_history,
    "executions-as-of": history.executions_as_of,
    "publish-editions": history.publish_quarterly_reports,
    "prepare": preparation.prepare,
    "publish-vectors": preparation.publish_vectors,
    "export-encoder": preparation.export_encoder,
    "split": split,
    "train": training.train,
    "build-model": training.build_model,
    "train-leak-free": train_leak_free,
    "train-untuned": train_untuned,
    "train-calibrated": train_calibrated,
    "retrain": retrain,
    "export-rules": export_rules,
    "score": score,
    "stream-landing": stream_landing,
    "stream-by-name": stream_by_name,
    "stream-by-month": stream_by_month,
    "stream-revisions": stream_revisions,
    "stream-scores": stream_scores,
    "query": run_query,
    "versions": versions,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: parameters in ``_OPTIONS`` become options, and other required ones become positionals."""
    parser = argparse.ArgumentParser(prog="tallygrove")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument(
            "-l",
            "--local",
            action="store_true",
            help="run on all cores of this machine",
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            if parameter.name in _OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **_OPTIONS[parameter.name]
                )
            elif handler is run_query and parameter.name == "name":
                queries = named_queries()
                subparser.add_argument("name", choices=queries, metavar="name")
                subparser.epilog = "\n".join(
                    f"{query_name:34}{query.purpose}"
                    for query_name, query in queries.items()
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    handler = args.pop("function")
    spark = build_session(args.pop("local"))
    try:
        result = handler(spark, **args)
    except (TallygroveError, AnalysisException) as error:
        log.error("error: %s", error)
        return 1
    if isinstance(result, training.TrainingReport):
        result.summary(spark).show()
        result = result.confusion_table(spark)
    if isinstance(result, DataFrame):
        result.show()
    return 0
