"""Command-line interface: `python -m skyledger JOB --data-dir DIR`. Job parameters are exposed as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import jobs as climate_jobs
from skyledger.learning import jobs as learning_jobs
from skyledger.plans import jobs as pipeline_jobs
from skyledger.plans import steps as pipeline_steps
from skyledger.quality import jobs as quality_jobs
from skyledger.session import build_session
from skyledger.sketches import jobs as sketch_jobs
from skyledger.spatial import jobs as spatial_jobs
from skyledger.streaming import jobs as streaming_jobs

JobFunction = Callable[..., DataFrame]

JOB_MODULES = (
    pipeline_jobs,
    streaming_jobs,
    quality_jobs,
    climate_jobs,
    spatial_jobs,
    sketch_jobs,
    learning_jobs,
    pipeline_steps,
)


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, JobFunction]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", metavar="PATH", help="write the result to a new Parquet folder"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type = next(
        iter(typing.get_args(parameter.annotation)), parameter.annotation
    )
    required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=date.fromisoformat if option_type is date else option_type,
        required=required,
        default=parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then show the first rows or write the full result to Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    result = job(
        SparkSession.getActiveSession() or build_session(f"skyledger {job.__name__}"),
        **options,
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
