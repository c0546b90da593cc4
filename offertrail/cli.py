"""Running layers and single jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame

from offertrail.plans.bronze.erasure import erase_users
from offertrail.plans.landing.inventory import scan_landing_folders
from offertrail.plans.layers import LAYER_TABLES, RunOptions, run_all_layers, run_layer
from offertrail.plans.recurring import refresh_lake
from offertrail.session import build_session
from offertrail.sources.files import FileFormat, store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offertrail").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offertrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    scan_parser = subparsers.add_parser(
        "scan", help="list what has landed, without loading it"
    )
    scan_parser.add_argument("landing", help="a landing folder, or a glob of them")
    scan_parser.add_argument(
        "--save", metavar="PATH", help="also store the list there, as Parquet"
    )
    scan_parser.set_defaults(command=_run_scan)

    layer_parser = subparsers.add_parser(
        "layer", help="build one layer from the one before it"
    )
    layer_parser.add_argument("layer", choices=list(LAYER_TABLES))
    layer_parser.add_argument(
        "origin", help="the folder to read; for bronze, it may be a glob"
    )
    layer_parser.add_argument("destination", help="the folder to write")
    layer_parser.set_defaults(command=_run_layer)

    all_parser = subparsers.add_parser(
        "all", help="build all three layers, or resume a stopped run"
    )
    all_parser.add_argument("landing", help="a landing folder, or a glob of them")
    all_parser.add_argument("lake", help="the folder that gets bronze, silver and gold")
    all_parser.add_argument(
        "--restart", action="store_true", help="start over instead of resuming"
    )
    all_parser.set_defaults(command=_run_all)

    for subparser in (layer_parser, all_parser):
        subparser.add_argument(
            "--week-start", type=date.fromisoformat, help="first day of the target week"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on the first bad row"
        )
        subparser.add_argument(
            "--from-wide-table",
            action="store_true",
            help="make gold from the wide silver table",
        )
        subparser.add_argument(
            "--format",
            choices=get_args(FileFormat),
            default="parquet",
            help="of bronze and silver",
        )

    refresh_parser = subparsers.add_parser(
        "refresh", help="add only new deliveries to the feature table"
    )
    refresh_parser.add_argument("landing", help="a landing folder, or a glob of them")
    refresh_parser.add_argument(
        "lake", help="the folder that gets bronze, silver and gold"
    )
    refresh_parser.add_argument(
        "--before", metavar="NAME", help="leave out deliveries from this name on"
    )
    refresh_parser.set_defaults(command=_run_refresh)

    erase_parser = subparsers.add_parser(
        "erase", help="remove users from a bronze archive, for good"
    )
    erase_parser.add_argument(
        "archive", help="the folder of print_loads, tap_loads and pay_loads"
    )
    erase_parser.add_argument("users", help="a Parquet table with the column user_id")
    erase_parser.set_defaults(command=_run_erase)

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of input tables"
    )
    job_parser.add_argument(
        "job", type=_resolve_job, help="such as plans.features.tables.print_features"
    )
    job_parser.add_argument("data_dir", help="the folder of the input tables")
    job_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        help="such as week_start=2020-11-23 strict=true",
    )
    job_parser.add_argument(
        "--save", metavar="PATH", help="also store the result there, as Parquet"
    )
    job_parser.set_defaults(command=_run_job)
    return parser


def _run_scan(options: argparse.Namespace) -> None:
    files_df = scan_landing_folders(build_session(), options.landing)
    files_df = store(files_df, options.save) if options.save else files_df
    print(*files_df.columns, sep="\t")
    for row in files_df.orderBy(
        "delivery_complete", "delivery", "file_name"
    ).toLocalIterator():
        print(*row, sep="\t")


def _run_layer(options: argparse.Namespace) -> None:
    row_counts = run_layer(
        build_session(),
        options.layer,
        options.origin,
        options.destination,
        _build_run_options(options),
    )
    for table, row_count in row_counts.items():
        print(f"{table}: {row_count} rows")


def _run_all(options: argparse.Namespace) -> None:
    spark = build_session()
    run_options = _build_run_options(options)
    counts_df = run_all_layers(
        spark, options.landing, options.lake, run_options, restart=options.restart
    )
    counts_df.orderBy("layer", "table_name").show(truncate=False)


def _run_refresh(options: argparse.Namespace) -> None:
    refresh_lake(build_session(), options.landing, options.lake, before=options.before)


def _run_erase(options: argparse.Namespace) -> None:
    spark = build_session()
    report_df = erase_users(spark, options.archive, spark.read.parquet(options.users))
    report_df.groupBy("log_name").sum("erased_rows", "kept_rows").show()


def _run_job(options: argparse.Namespace) -> None:
    result_df = options.job(
        build_session(), options.data_dir, **dict(options.parameters)
    )
    (store(result_df, options.save) if options.save else result_df).show()


def _build_run_options(options: argparse.Namespace) -> RunOptions:
    return RunOptions(
        options.week_start, options.strict, options.from_wide_table, options.format
    )


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    try:
        job = pkgutil.resolve_name(f"offertrail.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from error
    if not inspect.isfunction(job):
        raise argparse.ArgumentTypeError(f"{name} is not a function")
    return job


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse NAME=VALUE, trying JSON, date and datetime before falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value
