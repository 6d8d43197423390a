"""Command-line interface: ``python -m waymark JOB --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from waymark.jobs import (
    analyze,
    audit,
    clean,
    etl,
    ingest,
    learn,
    load,
    maintain,
    profile,
    protect,
    publish,
    stream,
    upkeep,
)
from waymark.session import build_session

_JOB_MODULES = (
    etl,
    upkeep,
    ingest,
    clean,
    load,
    publish,
    maintain,
    protect,
    profile,
    audit,
    analyze,
    learn,
    stream,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _location(text: str) -> tuple[str, str]:
    source, _, path = text.partition("=")
    sources = [field.name for field in fields(etl.SourceLocations)]
    if source not in sources or not path:
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=PATH, with a source among {', '.join(sources)}"
        )
    return source, path


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the command-line options that correspond to the job's parameters, plus ``--result``."""
    options = {
        "data_dir": (
            "--data",
            {"required": True, "help": "folder with the input tables"},
        ),
        "output_dir": (
            "--output",
            {
                "help": "folder for catalogue, snapshots and reports; without it, a trial"
            },
        ),
        "as_of": (
            "--as-of",
            {
                "type": _instant,
                "default": datetime.now(UTC),
                "help": "run time (default: now)",
            },
        ),
        "source": (
            "--source",
            {"help": "delimited files to read instead of the input table"},
        ),
        "jdbc_url": ("--jdbc-url", {"help": "database that holds the staging tables"}),
        "from_snapshots": (
            "--from-snapshots",
            {"action": "store_true", "help": "don't redo earlier stages"},
        ),
        "trust_short_log": (
            "--trust-short-log",
            {"action": "store_true", "help": "expire on too short a log too"},
        ),
        "back_office": (
            "--back-office",
            {
                "action": argparse.BooleanOptionalAction,
                "default": argparse.SUPPRESS,
                "help": "whether to replay the administrators' log too",
            },
        ),
        "versions": (
            "--versions",
            {
                "type": int,
                "nargs": 2,
                "metavar": ("OLD", "NEW"),
                "help": "versions to compare",
            },
        ),
        "locations": (
            "--location",
            {"type": _location, "action": "append", "metavar": "SOURCE=PATH"},
        ),
    }
    for name in list(inspect.signature(job).parameters)[1:]:
        flag, kwargs = options[name]
        subparser.add_argument(flag, dest=name, **kwargs)
    subparser.add_argument(
        "--result",
        help="new folder to write the job's rows to, as Parquet; else some are shown",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waymark", description="Run one job of the tourism catalogue."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[args.pop("job")]
    result_path = args.pop("result")
    if args.get("locations"):
        defaults = etl.SourceLocations.in_folder(args["data_dir"])
        args["locations"] = replace(defaults, **dict(args["locations"]))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waymark").setLevel(logging.INFO)

    result_df = job(build_session(), **args)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
