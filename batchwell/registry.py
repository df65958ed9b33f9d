"""Registry of the built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from batchwell.plans.fires import queries as fires
from batchwell.plans.lists import queries as lists
from batchwell.plans.matches import queries as matches
from batchwell.plans.movies import queries as movies
from batchwell.plans.polls import queries as polls
from batchwell.plans.uploads import queries as uploads
from batchwell.plans.weather import queries as weather
from batchwell.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    return {
        name: member
        for module in (movies, fires, weather, matches, uploads, polls, lists, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_expected_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL over the input tables, or ``None`` for samples, estimates and models."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
