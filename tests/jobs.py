"""Discover all public jobs that take a Spark session and an input data directory."""

import importlib
import inspect
import pkgutil

import offertrail.plans
import offertrail.streaming
from offertrail.definitions import PACKAGE_DIR


def _discover_public_jobs():
    for package in (offertrail.plans, offertrail.streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    yield name, function


JOBS = dict(_discover_public_jobs())

SQL_REFERENCE_JOBS = sorted(
    path.stem
    for folder in ("plans", "streaming")
    for path in (PACKAGE_DIR / folder).rglob("*.sql")
)
