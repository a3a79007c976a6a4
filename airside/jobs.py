"""Job discovery, and loading of the reference SQL that defines each job's expected result."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from airside import plans, streaming

Job = Callable[..., DataFrame]

_ENTRY_POINT_PREFIX = "run_"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:: ([^}]*))?\}")


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the ``run_<job>`` functions in the given modules, keyed by job name."""
    jobs = {
        name.removeprefix(_ENTRY_POINT_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_ENTRY_POINT_PREFIX)
    }
    return dict(sorted(jobs.items()))


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs in the batch and streaming packages, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_include(match: re.Match) -> str:
    fragment = load_reference_sql(match[1])
    if match[2]:
        fragment = fragment.format(*match[2].split(", "))
    return f"(\n{fragment})"


def load_reference_sql(name: str) -> str | None:
    """Load the DuckDB reference query stored next to a job's code, or return ``None`` if there is none.

    The queries favour readability over speed, and serve as documentation and as test oracles for the jobs.
    They refer to the input tables by name. ``${other}`` includes another file, and
    ``${other: a, b}`` also substitutes its ``{0}`` and ``{1}`` placeholders.
    """
    if name not in _find_sql_files():
        return None
    return _INCLUDE_PATTERN.sub(
        _expand_include, _find_sql_files()[name].read_text("utf-8")
    )
