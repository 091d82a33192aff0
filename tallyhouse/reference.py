"""Reference SQL: each query's result stated in plain SQL, for checking the Spark plans.

Every ``<query>.sql`` file sits beside the code that computes the query and is
written for DuckDB over the seven inputs registered as views under their own
names. The SQL states what the query returns in the most direct way (joins that
fan out, filters written once per table), independent of the plans that
compute it on Spark. Placeholders for the reporting month are filled in here.
"""

from __future__ import annotations

import string
from datetime import date, timedelta
from importlib import resources

from tallyhouse.functions.expressions import OpenMonth, month_start, resolve_as_of

_PACKAGES = ("operators", "functions", "plans", "sources", "streaming")


def _files() -> dict[str, object]:
    found = {}
    for pkg in _PACKAGES:
        for entry in resources.files(f"tallyhouse.{pkg}").iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry
    return found


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def _ts(d: date) -> str:
    return f"TIMESTAMPTZ '{d.isoformat()} 00:00:00+00'"


def _date(d: date) -> str:
    return f"DATE '{d.isoformat()}'"


def reference_sql(name: str, as_of: date | str | None = None, close_month: date | None = None) -> str:
    """The reference SQL of query ``name`` for reporting date ``as_of`` (default today, UTC).

    ``close_month`` (default: the month before ``as_of``'s) is the month a
    month-close query replaces.
    """
    text = _files()[name].read_text(encoding="utf-8")
    d = resolve_as_of(as_of)
    m = OpenMonth.of(d)
    close = month_start(close_month) if close_month is not None else month_start(m.start - timedelta(days=1))
    cm = OpenMonth.of(close)
    return string.Template(text).substitute(
        start_ts=_ts(m.start),
        end_ts=_ts(m.end),
        month=_date(m.start),
        as_of=_date(d),
        close_start_ts=_ts(cm.start),
        close_end_ts=_ts(cm.end),
        close_month=_date(cm.start),
    )
