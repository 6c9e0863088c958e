"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file is a SELECT over the input tables registered as
views under their own names.  Files starting with ``_`` are shared common
table expressions; :func:`reference_sql` prepends the ones a statement uses,
in dependency order.  Statements over ``fact`` also need the order fact
registered under that name.  The tests compare each job with its statement; the SQL
is an independent, window-function formulation, not the plan that runs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

#: Shared expressions in dependency order: (cte name, file stem, names it uses).
_SHARED = (
    ("verdicts", "_verdicts", ()),
    ("checked", "_checked", ("verdicts",)),
    ("loaded", "_loaded", ("checked",)),
    ("raw_orders", "_raw_orders", ("loaded",)),
    ("applied", "_applied", ("loaded",)),
    ("stg_orders", "_stg_orders", ("raw_orders",)),
    ("stg_customers", "_stg_customers", ()),
    ("stg_products", "_stg_products", ()),
    ("stg_inventory", "_stg_inventory", ()),
    ("sales_orders", "_sales_orders", ("raw_orders",)),
    ("prior_fact", "_prior_fact", ("checked", "stg_customers", "stg_products")),
)


def _read(stem: str) -> str:
    return (_SQL_DIR / f"{stem}.sql").read_text().strip().rstrip(";")


def _uses(text: str, name: str) -> bool:
    import re

    return re.search(rf"\b{name}\b", text) is not None


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one job."""
    return compose(_read(name))


def compose(body: str) -> str:
    """Prefix a statement with the shared expressions it uses."""
    body = body.strip().rstrip(";")
    needed: set[str] = set()
    frontier = [n for n, _, _ in _SHARED if _uses(body, n)]
    deps = {n: d for n, _, d in _SHARED}
    while frontier:
        n = frontier.pop()
        if n not in needed:
            needed.add(n)
            frontier.extend(deps[n])
    ctes = [f"{n} AS (\n{_read(stem)}\n)" for n, stem, _ in _SHARED if n in needed]
    if not ctes:
        return body
    prefix = "WITH " + ",\n".join(ctes)
    if body[:15].upper() == "WITH RECURSIVE ":
        return prefix.replace("WITH ", "WITH RECURSIVE ", 1) + ",\n" + body[15:]
    if body[:5].upper() == "WITH ":
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
