"""Reference SQL (DuckDB dialect) kept beside the operators it checks.

Each ``.sql`` file computes one result over the raw tables, which are
expected as views named after them.  A file may start with a line
``-- needs: daily, monthly`` naming shared intermediate results; they are
added as common table expressions in that order.  The tests run these
statements on DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent

# Shared intermediate results and the file that defines each.
SHARED = {
    "daily": "plans/daily_indicator_table",
    "monthly": "plans/monthly_weather_table",
    "seasonal": "plans/seasonal_weather_table",
    "rolled": "operators/raw_daily_aggregates",
    "sun": "operators/current_daily_sun_rows",
    "current_hours": "operators/current_staged_hours",
    "judged": "operators/judged_responses",
    "flat_hourly": "operators/flat_hourly_rows",
    "flat_daily": "operators/flat_daily_rows",
}

# Which shared results a shared result itself reads.
_SHARED_NEEDS = {
    "monthly": ["daily"],
    "seasonal": ["daily"],
    "flat_hourly": ["judged"],
    "flat_daily": ["judged"],
}

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def read_sql(path: str) -> str:
    return (_ROOT / f"{path}.sql").read_text()


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return [n.strip() for n in m.group(1).split(",")] if m else []


def _ordered(needs: list[str]) -> list[str]:
    out: list[str] = []
    for n in needs:
        for dep in _ordered(_SHARED_NEEDS.get(n, [])) + [n]:
            if dep not in out:
                out.append(dep)
    return out


def compose(path: str, inputs: dict[str, str] | None = None) -> str:
    """The statement of ``path`` with its shared results prepended as CTEs.

    ``inputs`` maps names to statements placed first; a name equal to a table
    name (``hourly_obs``) runs the whole statement over that result instead.
    """
    text = read_sql(path)
    ctes = list((inputs or {}).items())
    ctes += [(n, _body(read_sql(SHARED[n]))) for n in _ordered(_needs(text))]
    # Shared results are computed once (DuckDB would otherwise inline them per use).
    body = _body(text)
    if not ctes:
        return body
    head = ",\n".join(f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes)
    if re.match(r"(?i)^with\s", body):
        return f"WITH {head},\n{body[4:].lstrip()}"
    return f"WITH {head}\n{body}"
