"""Discover jobs by name and parse their arguments from strings."""

import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from aerocohort import plans
from aerocohort.settings import Collection, get_standard_collection

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in ``aerocohort.plans`` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


def get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_argument(text: str, target_type: Any) -> Any:
    """Parse a string as ``target_type``.

    Lists and dataclasses are given as JSON. A standard collection may also be given by name.
    """
    is_json = text.startswith(("[", "{")) and target_type not in (str, str | None)
    return _convert(json.loads(text) if is_json else text, target_type)


def _convert(value: Any, target_type: Any) -> Any:
    if isinstance(target_type, UnionType):
        return None if value == "" else _convert(value, get_args(target_type)[0])
    if get_origin(target_type) in (Sequence, tuple):
        items = value if isinstance(value, list) else [value]
        return tuple(_convert(item, get_args(target_type)[0]) for item in items)
    if target_type is Collection and isinstance(value, str):
        return get_standard_collection(value)
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        fields = dict(value)
        return target_type(
            **{
                name: _convert(item, field_types.get(name))
                for name, item in fields.items()
            }
        )
    if target_type is bool:
        return bool(["false", "true"].index(str(value).lower()))
    if target_type is date:
        return date.fromisoformat(value)
    return target_type(value) if target_type in (int, float, str) else value
