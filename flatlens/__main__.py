"""Command-line interface: ``python -m flatlens JOB DATA_DIR [options]``."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from flatlens.catalog import JOBS
from flatlens.session import build_session


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a number, string or sequence of either, recursing into dataclass fields."""
    if dataclasses.is_dataclass(parameter.annotation):
        for field in inspect.signature(parameter.annotation).parameters.values():
            _add_option(parser, field)
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if value_type in (str, int, float):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=value_type,
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s" if parameter.default else None,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="flatlens", description="Analyse apartment listings."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--result", help="a new folder to save the whole result in as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def build_job_arguments(job: Callable, options: dict) -> dict:
    """Build a job's keyword arguments, grouping parsed options into its dataclass parameters."""
    kwargs = dict(options)
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(config_cls := parameter.annotation):
            kwargs[name] = config_cls(
                *(kwargs.pop(f.name) for f in dataclasses.fields(config_cls))
            )
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    num_rows = options.pop("show")
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("flatlens").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **build_job_arguments(job, options))
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    result_df.show(num_rows)


if __name__ == "__main__":
    main()
