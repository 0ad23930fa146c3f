"""Job registry. A job is a function run_<name>(spark, data_dir, ...) that returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

# Packages scanned for jobs, ordered from ingestion to machine learning.
PACKAGES = (
    "sources",
    "plans",
    "quality",
    "incremental",
    "reports",
    "streaming",
    "estimates",
    "learning",
)


def discover_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a package's modules, keyed by job name."""
    root = import_module(f"fleetmeter.{package}")
    modules = [
        import_module(f"{root.__name__}.{module_info.name}")
        for module_info in iter_modules(root.__path__)
    ]
    return {
        name.removeprefix("run_"): job
        for module in modules
        for name, job in vars(module).items()
        if name.startswith("run_") and job.__module__ == module.__name__
    }


JOBS = {
    name: job for package in PACKAGES for name, job in discover_jobs(package).items()
}
