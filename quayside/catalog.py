"""Job discovery and lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.ingestion",
    "plans.layers",
    "plans.backfill",
    "plans.revisions",
    "plans.provenance",
    "plans.dimension",
    "plans.quality",
    "plans.markets",
    "plans.growth",
    "plans.surges",
    "plans.monthly",
    "plans.codes",
    "plans.learning",
    "plans.roster",
    "plans.steps",
    "streaming.records",
    "streaming.refresh",
    "streaming.roster",
)


def _is_job(func: Callable) -> bool:
    """Return whether ``func`` is public and takes ``spark`` and ``data_dir``, with all else keyword-only."""
    parameters = inspect.signature(func).parameters.values()
    positional = [
        parameter.name
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]
    return positional == ["spark", "data_dir"] and not func.__name__.startswith("_")


def load_jobs() -> dict[str, Job]:
    return discover_jobs(*(import_module(f"quayside.{name}") for name in JOB_MODULES))


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def get_required_options(job: Job) -> list[str]:
    return [
        name
        for name, option in get_job_options(job).items()
        if option.default is option.empty
    ]
