"""Small lookup tables embedded in the query plan as single literals.

``F.lit`` would add one plan node per element, which slows down every later step of building the plan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable[Any], element_type: str) -> Column:
    """Return a constant array of ``values`` with the SQL type ``element_type``."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def map_lookup(key_col: str, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up column ``key_col`` in ``mapping``, returning a value of SQL type ``value_type`` or null if missing."""
    map_col = F.map_from_arrays(
        literal_array(mapping, "string"), literal_array(mapping.values(), value_type)
    )
    return F.try_element_at(map_col, key_col)
