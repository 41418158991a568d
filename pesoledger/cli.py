"""Run a job from the command line; its keyword parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pesoledger.functions.money import Number, exact
from pesoledger.jobs import JOBS, LOADERS, Job
from pesoledger.reports.headings import with_headings
from pesoledger.session import build_session
from pesoledger.sources.delivery import DelimitedExport, ParquetExport
from pesoledger.sources.warehouse import Warehouse

COMMANDS = JOBS | LOADERS


def date_time(text: str) -> datetime:
    """Parse a timezone-naive ISO date or datetime; ``now`` is resolved once for the whole run."""
    parsed = datetime.now() if text == "now" else datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        raise ValueError(f"{text} has a time zone, which the extracts do not")
    return parsed


# ``add_argument`` kwargs, keyed by the job parameter's type annotation.
OPTION_KWARGS_BY_TYPE = {
    datetime: {"type": date_time, "metavar": "DATE"},
    datetime | None: {"type": date_time, "metavar": "DATE"},
    Number: {"type": exact, "metavar": "NUMBER"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    Sequence[int]: {"type": int, "metavar": "N", "nargs": "+"},
    Sequence[str]: {"metavar": "TEXT", "nargs": "+"},
    str: {},
    str | None: {},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pesoledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pesoledger").setLevel(logging.INFO)
    job = COMMANDS[args.job]
    spark = build_session(args.master)

    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_keyword_only_params(job)
    }
    if job_kwargs.get("warehouse"):
        job_kwargs["warehouse"] = Warehouse(spark, args.warehouse, args.namespace)
    result_df = job(spark, args.data_dir, **job_kwargs)

    if args.csv:
        export = DelimitedExport(spark, args.csv, args.job)
        result_df = with_headings(result_df)
    elif args.parquet:
        export = ParquetExport(spark, args.parquet, args.job)
    else:
        result_df.show(args.show, truncate=False)
        return
    export.replace(result_df)
    print(export.location)


def _get_keyword_only_params(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder of extracts, or catalog:NAMESPACE")
    for param in _get_keyword_only_params(job):
        if param.name == "warehouse":
            parser.add_argument(
                "--warehouse", metavar="DIR", help="where stored tables are kept"
            )
            parser.add_argument(
                "--namespace", default=Warehouse.namespace, help="their owner"
            )
            continue
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=param.default,
            help=None if param.default is None else "default: %(default)s",
            **OPTION_KWARGS_BY_TYPE[param.annotation],
        )

    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="N", help="print the first N rows"
    )
    output.add_argument(
        "--parquet", metavar="DIR", help="store the whole result in DIR/JOB"
    )
    output.add_argument(
        "--csv", metavar="DIR", help="the same as CSV under Spanish headings"
    )
