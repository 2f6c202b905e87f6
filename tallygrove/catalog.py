"""Look up the named queries of ``tallygrove.plans``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans import (
    breakdowns,
    classes,
    deliveries,
    features,
    models,
    overruns,
    reconciliation,
    streams,
)

_MODULES = (
    deliveries,
    overruns,
    breakdowns,
    reconciliation,
    features,
    classes,
    models,
    streams,
)


@dataclass(frozen=True)
class NamedQuery:
    """A function of a session and a data folder, and the DuckDB statement of its result if it has one."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def named_queries() -> dict[str, NamedQuery]:
    return {
        name: NamedQuery(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
