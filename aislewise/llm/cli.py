"""The command line for corpus work: each command reads Parquet tables and writes its result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm import packing, plans, tables, warc
from aislewise.session import build_session

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. An output folder that exists already is an error, and is left as it is."""
    options = _build_parser().parse_args(arguments)
    options.run(build_session(f"aislewise {options.command}"), options).write.parquet(
        options.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "aislewise.llm",
        description="Training data for language models, prepared with Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(name: str, purpose: str, run: Command, **inputs: str) -> None:
        command = commands.add_parser(name, help=purpose, description=purpose)
        for option, meaning in {
            **inputs,
            "output": "new Parquet folder for the result",
        }.items():
            command.add_argument(f"--{option}", required=True, help=meaning)
        command.set_defaults(run=run)

    data = "folder of <table>.parquet"
    for report in plans.REPORTS:
        add(
            report.__name__.replace("_", "-"),
            report.__doc__,
            _make_report_command(report),
            data=data,
        )
    add(
        "archive",
        "Write the pages as WARC files, and give their index.",
        _archive,
        data=data,
        folder="for the files",
    )
    add(
        "restore",
        "Read the pages back from their WARC files.",
        _restore,
        index="what archive gave",
    )
    add(
        "sequences",
        "Join packed pieces into one padded row per sequence.",
        _sequences,
        pieces="the pipeline's result",
    )
    return parser


def _make_report_command(report: Callable[[SparkSession, str], DataFrame]) -> Command:
    return lambda spark, options: report(spark, options.data)


def _archive(spark: SparkSession, options: Namespace) -> DataFrame:
    return warc.write_archives(tables.pages(spark, options.data), options.folder)


def _restore(spark: SparkSession, options: Namespace) -> DataFrame:
    return warc.restore_pages(spark.read.parquet(options.index))


def _sequences(spark: SparkSession, options: Namespace) -> DataFrame:
    return packing.join_sequences(spark.read.parquet(options.pieces))
