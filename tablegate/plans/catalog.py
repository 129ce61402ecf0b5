"""Discover built-in jobs and look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tablegate import plans
from tablegate.plans.compute.words import count_words_to_folder
from tablegate.plans.loads.postal import load_by_state
from tablegate.sources.inventory import list_files
from tablegate.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]


def get_jobs_by_name() -> dict[str, Job]:
    """Return the jobs that need only a data directory: the public functions of each ``queries`` module."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        job.__name__: job for module in modules for job in get_public_functions(module)
    }


def get_file_jobs_by_name() -> dict[str, Job]:
    """Return the batch and streaming jobs that process a folder of input files."""
    jobs = (
        list_files,
        load_by_state,
        count_words_to_folder,
        *get_public_functions(streaming_jobs),
    )
    return {job.__name__: job for job in jobs}


def get_public_functions(module: ModuleType) -> list[Job]:
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]
