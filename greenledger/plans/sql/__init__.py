"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated in SQL.

Each ``<name>.sql`` file states what one job returns over the input tables,
registered as views under their own names (usage_export, region_catalog, ...).
Shared building blocks (``_silver.sql``, ``_fact_cost.sql``, ...) are common
table expressions; a file lists the ones it needs on a ``-- uses:`` line and
:func:`reference_sql` prepends them in dependency order.  Tests run these
statements in DuckDB and compare the results with the Spark jobs.

Rounding: ``round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,18)), n)`` rounds the
shortest decimal text of a double half away from zero, as Spark's ``round`` does.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


@cache
def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    found = _USES.search(text)
    if not found:
        return []
    return [u.strip() for u in found.group(1).split(",") if u.strip()]


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(names: list[str], seen: list[str]) -> None:
    for name in names:
        if name in seen:
            continue
        _order(_uses(_read("_" + name)), seen)
        seen.append(name)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``, shared CTEs included."""
    text = _read(name)
    deps: list[str] = []
    _order(_uses(text), deps)
    body = _body(text)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(_read('_' + dep))}\n)" for dep in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
