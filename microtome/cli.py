"""Command-line entry point for running a job: ``python -m microtome JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from microtome.operators.grids import Segment
from microtome.operators.networks import OnnxNetwork
from microtome.operators.slide_sets import SlideFiles
from microtome.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

JOB_MODULES = (
    "end_to_end",
    "annotations",
    "slides",
    "views",
    "patches",
    "features",
    "training",
    "evaluation",
    "scoring",
    "score_log",
    "heatmaps",
    "uploads",
    "studies",
    "exploration",
    "streams",
)

# Object-valued job parameters, mapped to (CLI flag, metavar, factory that builds the object).
_OPENED = {
    "slides": ("--slides-dir", "PATH", SlideFiles.in_folder),
    "network": ("--onnx-file", "PATH", OnnxNetwork),
    "segment": (
        "--segment",
        ",".join(Segment._fields),
        lambda _, text: Segment.from_text(text),
    ),
}


def get_jobs() -> Jobs:
    """Return all slide-processing jobs, keyed by name."""
    return collect_jobs(
        *(importlib.import_module(f"microtome.plans.{name}") for name in JOB_MODULES)
    )


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(offered: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    main_parser = argparse.ArgumentParser(prog="microtome", description="Run one job.")
    subparsers = main_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--result", help="a new folder for the result; else it is previewed"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return main_parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    if parameter.name in _OPENED:
        flag, metavar, _ = _OPENED[parameter.name]
        parser.add_argument(
            flag, dest=parameter.name, required=required, metavar=metavar
        )
    elif required:
        parser.add_argument(parameter.name, type=arg_type)
    elif typing.get_origin(arg_type) is Sequence:
        parser.add_argument(flag, type=typing.get_args(arg_type)[0], nargs="+")
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    offered = offered or get_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("microtome").setLevel(logging.INFO)
    job = offered[options.pop("job")]
    output_path = options.pop("result")
    spark = build_session(options.pop("master"))
    for name, (*_, factory) in _OPENED.items():
        if options.get(name):
            options[name] = factory(spark, options[name])
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
