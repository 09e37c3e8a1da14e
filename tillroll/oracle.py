"""DuckDB reference SQL for the queries whose result SQL can state, gathered by query name.

Each statement is a constant named `<QUERY>_SQL` beside the query's Spark code; it reads the
tables registered as DuckDB views under their names (`retail_sales`, `dashboard_slices`).
"""

from __future__ import annotations

from tillroll import jobs
from tillroll.operators import baskets, cleaning, customers, growth, periods, reports, segments

_MODULES = (baskets, cleaning, reports, customers, segments, periods, growth)


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a reference statement."""
    out = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(jobs, name, None)):
                    out[name] = value
    return out
