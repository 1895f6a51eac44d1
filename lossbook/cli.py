"""Command-line interface: ``python -m lossbook JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import NoneType, UnionType

from lossbook.governance.gold import UnknownKeysError
from lossbook.job import all_jobs
from lossbook.operators.metric_view import FieldNameError
from lossbook.session import build_session
from lossbook.sources.constraints import ConstraintError
from lossbook.sources.inputs import MissingColumnsError
from lossbook.sources.workspace import freeing_scratch
from lossbook.streaming.intake import SettingsChangedError


def _load_settings_file(path: str) -> Mapping:
    """Load a JSON file, or YAML if PyYAML is installed, parsing floats as exact decimals."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise argparse.ArgumentTypeError(
                "YAML files need PyYAML; install it or use JSON"
            ) from error
        text = json.dumps(yaml.safe_load(text))
    return json.loads(text, parse_float=Decimal)


def _get_argument_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (UnionType, typing.Union):
        return _get_argument_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {**_get_argument_options(type_args[0]), "nargs": "*"}
    if Mapping in (origin, annotation):
        return {"type": _load_settings_file, "metavar": "JSON_OR_YAML_FILE"}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_job_subparser(subparsers, name: str, job_fn: Callable) -> None:
    description = inspect.getdoc(job_fn)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _, source_param, *option_params = inspect.signature(job_fn).parameters.values()
    source_kwargs = {} if source_param.default is source_param.empty else {"nargs": "?"}
    parser.add_argument(
        "data_dir",
        help="input folder; for a report, also catalog:SCHEMA[=FOLDER]",
        **source_kwargs,
    )
    for parameter in option_params:
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            flag_kwargs = _get_argument_options(parameter.annotation)
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **flag_kwargs,
            )
    parser.add_argument(
        "--save-to",
        metavar="NEW_FOLDER",
        help="write the whole report there as Parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the book's jobs."""
    parser = argparse.ArgumentParser(
        prog="lossbook", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in (jobs or all_jobs()).items():
        _add_job_subparser(subparsers, name, job_fn)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job given on the command line, then save or print its report."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, save_to, num_rows = (
        options.pop(key) for key in ("job", "data_dir", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lossbook").setLevel(logging.INFO)

    spark = build_session()
    with freeing_scratch(spark):
        try:
            # Unwrap the job to preserve exact decimals, which suit display and storage better than doubles.
            report = inspect.unwrap(jobs[name])(spark, data_dir, **options)
        except (
            ConstraintError,
            FieldNameError,
            MissingColumnsError,
            SettingsChangedError,
            UnknownKeysError,
        ) as error:
            raise SystemExit(f"{name}: {error}") from error
        if save_to:
            report.write.parquet(save_to)
        else:
            report.show(num_rows, truncate=False)
