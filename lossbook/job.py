"""What all jobs share: a name to run them by, and the form of their reports."""

import functools
import importlib
import pkgutil
from collections.abc import Callable
from typing import ParamSpec

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lossbook.functions.text import quoted

Parameters = ParamSpec("Parameters")

JOB_PACKAGES = ("lossbook.plans", "lossbook.streaming")
_job_registry: dict[str, Callable[..., DataFrame]] = {}


def as_report(rows: DataFrame) -> DataFrame:
    """Show exact decimals as doubles. Stored tables and all arithmetic keep the decimals."""
    decimals = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: F.col(quoted(name)).cast("double") for name in decimals}
    )


def job(function: Callable[Parameters, DataFrame]) -> Callable[Parameters, DataFrame]:
    """Mark a function of ``(spark, data_dir, **options)`` as a job that returns a report."""

    @functools.wraps(function)
    def run(*args: Parameters.args, **kwargs: Parameters.kwargs) -> DataFrame:
        return as_report(function(*args, **kwargs))

    _job_registry[function.__name__] = run
    return run


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the library, by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_job_registry.items()))
