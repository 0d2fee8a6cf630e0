"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from geocloak.plans import (
    audits,
    boxes,
    ingest,
    models,
    movement,
    neighbors,
    private_search,
    samples,
    squares,
    stores,
    streams,
    studies,
    surrogates,
)

_JOB_MODULES = (
    private_search,
    ingest,
    stores,
    samples,
    boxes,
    movement,
    neighbors,
    squares,
    surrogates,
    studies,
    audits,
    streams,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Returns the job modules' public functions that require only `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_params(function) == ["spark", "data_dir"]
    }


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Returns a job's keyword-only options and their default values."""
    return dict(job.__kwdefaults__ or {})


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty]
