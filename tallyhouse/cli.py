"""CLI: `tallyhouse JOB SOURCE [--output FOLDER] [options]`. A job's keyword-only parameters become its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.deliveries import jobs as deliveries
from tallyhouse.plans.orders import jobs as orders
from tallyhouse.plans.retail import jobs as retail
from tallyhouse.plans.taxi import jobs as taxi
from tallyhouse.plans.text import jobs as text
from tallyhouse.plans.transit import jobs as transit
from tallyhouse.plans.warehouse import jobs as warehouse
from tallyhouse.session import build_session, temporary_checkpoints
from tallyhouse.sources.runs import start_run
from tallyhouse.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        text,
        retail,
        orders,
        deliveries,
        warehouse,
        transit,
        taxi,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job and write its result under `--output`, or show the first rows if no output is given."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    source = options.pop("source")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    with temporary_checkpoints():
        _run_job(build_session(), name, jobs[name], source, output, options)


def _run_job(
    spark: SparkSession,
    name: str,
    job: Job,
    source: str,
    output: str | None,
    options: dict,
) -> None:
    if output is None:
        job(spark, source, **options).show(truncate=False)
    elif "output" in inspect.signature(job).parameters:
        job(spark, source, output, **options)
    else:
        with start_run(spark, output, name) as run:
            run.write_table(job(spark, source, **options))


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "source", help="the folder of Parquet tables or raw files"
        )
        subparser.add_argument("--output", help="the folder under which to write")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=is_required,
                    default=argparse.SUPPRESS,
                    help=None if is_required else f"default: {parameter.default}",
                    **_get_argparse_kwargs(parameter.annotation),
                )
    return parser


def _get_argparse_kwargs(annotation) -> dict:
    """Map a type annotation to keyword arguments for `add_argument`."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Mapping:
        return {"type": json.loads}
    if origin is Sequence:
        return {"nargs": "*", **_get_argparse_kwargs(type_args[0])}
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
