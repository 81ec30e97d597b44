"""Plan a server consolidation with Spark. Run a job with --help to see its options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fleetfold import jobs
from fleetfold.policy import Policy, policy_from_json
from fleetfold.sources.sinks import WRITE_OPTIONS, write_table

Jobs = dict[str, Callable[..., DataFrame]]


def _policy_file(path: str) -> Policy:
    try:
        return policy_from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# CLI options, each added only to jobs that have a parameter of the same name.
OPTIONS = {
    "policy": {
        "type": _policy_file,
        "metavar": "FILE",
        "help": "JSON with rules, targets, ...",
    },
    "format": {"choices": list(WRITE_OPTIONS), "help": "file format of the reports"},
    "strict": {
        "action": "store_true",
        "help": "stop on a CPU speed that cannot be read",
    },
    "trial": {
        "type": lambda path: _policy_file(path).importing,
        "metavar": "FILE",
        "help": "policy whose import settings are tried",
    },
    "extra_columns": {
        "action": "store_true",
        "help": "carry undeclared columns into the report",
    },
    "exhaustive": {"action": "store_true", "help": "also score pairs with many rivals"},
    "max_columns": {"type": int, "help": "widest sheet to write"},
    "rows_per_shard": {"type": int, "help": "servers that one task packs together"},
    "seed": {"type": int, "help": "draw another sample"},
}


def get_all_jobs() -> Jobs:
    """Return the jobs from all job modules, keyed by name."""
    modules = [
        import_module(f"{jobs.__name__}.{module.name}")
        for module in pkgutil.iter_modules(jobs.__path__)
        if not module.ispkg
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the public functions in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if inspect.signature(job).return_annotation is DataFrame
    }


def _build_parser(offered: Jobs, about: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetfold", description=about)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        about = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder with the source tables or workbooks"
        )
        subparser.add_argument(
            "output_dir", help="folder in which each dataset gets a subfolder"
        )
        for option in OPTIONS:
            if option in inspect.signature(job).parameters:
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **OPTIONS[option]
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Jobs | None = None, about: str = __doc__
) -> None:
    """Run one job, write its result unless the job does so itself, and print the first rows."""
    options = vars(_build_parser(offered or get_all_jobs(), about).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    logging.basicConfig()
    logging.getLogger("fleetfold").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"fleetfold {job.__name__}").getOrCreate()
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, output_dir=output_dir, **options)
    else:
        result = write_table(job(spark, **options), output_dir, job.__name__)
    result.show()
