"""Reference SQL (DuckDB) for the named jobs, gathered from beside their code.

A job ``name`` has reference SQL when its module defines ``NAME_SQL``; the SQL runs
over DuckDB views named after the feed tables.
"""

from __future__ import annotations

from collections.abc import Callable

from orderwright.plans import analytics, checks, loading, report, staging, warehouse

MODULES = (staging, loading, checks, analytics, warehouse, report)

# Jobs that write and read back a validated load: their reference SQL states the
# result of a load that passes validation.
NEEDS_VALID_LOAD = ("load_run", "rerun_without_reset", "create_views", "report_summary")


def reference_queries() -> dict[str, tuple[Callable, str]]:
    """name -> (job function of (spark, feed_dir), DuckDB SQL)."""
    out: dict[str, tuple[Callable, str]] = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    out[name] = (job, getattr(module, attr))
    return out


def reference_sql() -> dict[str, str]:
    return {name: sql for name, (_job, sql) in reference_queries().items()}
