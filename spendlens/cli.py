"""CLI entry points for running the end-to-end application, scoring with a saved model, and running a job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendlens.columns import SEED
from spendlens.models.settings import ModelSettings
from spendlens.plans import (
    activation,
    audits,
    cohorts,
    evaluation,
    experiments,
    features,
    outreach,
    preparation,
    profiles,
    propensity,
    ranking,
    training,
)
from spendlens.runtime import build_session
from spendlens.sources import sinks
from spendlens.sources.tables import Tables
from spendlens.streaming import cards, payments

_JOB_MODULES = (
    propensity,
    activation,
    profiles,
    cohorts,
    audits,
    features,
    preparation,
    training,
    experiments,
    evaluation,
    ranking,
    outreach,
    payments,
    cards,
)

logger = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> None:
    """Rank consumer cards by how much they behave like known businesses."""
    parser = argparse.ArgumentParser(prog="spendlens", description=main.__doc__)
    parser.add_argument(
        "--consumer", required=True, help="Parquet table of consumer card payments"
    )
    parser.add_argument(
        "--business",
        required=True,
        help="Parquet table of known business card payments",
    )
    parser.add_argument("--merchants", required=True, help="Parquet table of merchants")
    parser.add_argument(
        "--output-dir",
        default="outputs",
        help="folder for all results (default: %(default)s)",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="seed of split and models (default: %(default)s)",
    )
    options = parser.parse_args(arguments)

    _enable_progress_logging()
    paths = options.consumer, options.business, options.merchants, options.output_dir
    leaderboard, _ = propensity.find_candidates(
        build_session(), *paths, ModelSettings(seed=options.seed)
    )
    leaderboard.orderBy("rank").show(truncate=False)
    logger.info("Profiles, reports and candidates are in %s", options.output_dir)


def score(arguments: Sequence[str] | None = None) -> None:
    """Score consumer payments with a saved model, and write the scores, cut-offs and contact lists of that run."""
    parser = argparse.ArgumentParser(prog="spendlens.score", description=score.__doc__)
    parser.add_argument(
        "--model",
        required=True,
        help="a saved model, such as the application's propensity_model",
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the merchants, outcomes and business payments",
    )
    parser.add_argument(
        "--payments",
        help="Parquet table of the payments to score (default: the folder's consumers)",
    )
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="score only payments booked from this day on",
    )
    parser.add_argument(
        "--output-dir",
        default="outputs",
        help="folder for all results (default: %(default)s)",
    )
    options = parser.parse_args(arguments)

    _enable_progress_logging()
    tables = Tables(build_session("spendlens.score"), options.data_dir)
    scores = activation.score_and_activate(
        tables, options.model, options.output_dir, options.payments, options.since
    )
    logger.info(
        "Scored %d cards; the feed, cut-offs and contact lists are in %s",
        scores.count(),
        options.output_dir,
    )


def run_job(arguments: Sequence[str] | None = None) -> None:
    """Run one job over a folder of input tables and write its result as Parquet."""
    jobs = get_available_jobs()
    summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="spendlens.job",
        description=run_job.__doc__,
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per input table"
    )
    parser.add_argument(
        "--output-dir",
        default="outputs",
        help="the job writes to OUTPUT_DIR/JOB (default: outputs)",
    )
    parser.add_argument(
        "--scores",
        help="score feed for the ranking and outreach jobs (default: legacy_scores)",
    )
    options = parser.parse_args(arguments)

    _enable_progress_logging()
    job = jobs[options.job]
    folder = posixpath.join(options.output_dir, options.job)
    parameters = inspect.signature(job).parameters
    if options.scores and "scores_path" not in parameters:
        parser.error(f"{options.job} takes no --scores")
    paths = {"output_dir": folder, "scores_path": options.scores}
    job_kwargs = {name: path for name, path in paths.items() if name in parameters}
    result = job(build_session(options.job), options.data_dir, **job_kwargs)
    path = posixpath.join(folder, "result.parquet")
    logger.info("Wrote %d rows to %s", sinks.write_table(result, path).count(), path)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _enable_progress_logging() -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
