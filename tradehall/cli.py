"""Command-line interface: `tradehall JOB SOURCE [--option value ...]`.

A job's options are the keyword arguments of its function.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import datetime

from tradehall.jobs import JOBS
from tradehall.rules import Limits
from tradehall.settings import build_session
from tradehall.sources.tables import open_marketplace

_PARSERS = {
    "int": int,
    "float": float,
    "datetime": datetime.fromisoformat,
    "Limits": lambda text: Limits(**json.loads(text)),
}


def sql(spark, source: str, query: str = "show views"):
    """Run a Spark SQL query over the 14 tables."""
    open_marketplace(spark, source).create_views()
    return spark.sql(query)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradehall", description=__doc__.splitlines()[-1]
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (JOBS | {"sql": sql}).items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="the folder of an export or of a snapshot store"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        for option in list(inspect.signature(job).parameters.values())[2:]:
            is_mapping = option.annotation.startswith("Mapping")
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=json.loads if is_mapping else _PARSERS.get(option.annotation, str),
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if "output" in options and not options["output"]:
        parser.error("this job publishes a snapshot; name its folder with --output")
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)
