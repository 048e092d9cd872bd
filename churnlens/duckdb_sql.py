"""DuckDB statements that restate what each report returns.

Each report with a fixed answer has a ``.sql`` file beside the module that
computes it (``operators/sql``, ``plans/sql``, ``streaming/sql``), written
independently in DuckDB's dialect over the raw tables registered as views
(customers_raw, transactions_raw, customer_updates, cancellations).  The test suite runs
both and compares them.  Shared steps (first copies, the two cleaning
recipes) are their own files and are prepended as common table expressions
when a statement refers to them.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_DIRS = [_HERE / "operators" / "sql", _HERE / "plans" / "sql", _HERE / "streaming" / "sql"]

# Shared relations in dependency order (later ones may use earlier ones).
SHARED = ["first_copies", "clean_customers", "clean_transactions"]

# Reports whose answer is, by definition, another report's answer.
SAME_AS = {
    "stream_first_copy_transactions": "first_copy_transactions",
    "transactions_incremental_load": "first_copy_transactions",
    "stream_customer_upsert": "customers_upsert",
    "churn_report_job": "cleaning_audit",
}


def _read(name: str) -> str | None:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            lines = [ln for ln in p.read_text().splitlines() if not ln.lstrip().startswith("--")]
            return "\n".join(lines).strip()
    return None


def _uses(text: str, rel: str) -> bool:
    return re.search(rf"\b{rel}\b", text) is not None


def statement(name: str) -> str | None:
    """The complete DuckDB statement for report ``name``, or None."""
    body = _read(SAME_AS.get(name, name))
    if body is None:
        return None
    needed: list[str] = []
    texts = {rel: _read(rel) for rel in SHARED}
    for rel in reversed(SHARED):
        if rel == name:
            continue
        if _uses(body, rel) or any(_uses(texts[n], rel) for n in needed):
            needed.append(rel)
    ctes = [f"{rel} AS (\n{texts[rel]}\n)" for rel in SHARED if rel in needed]
    if not ctes:
        return body
    if re.match(r"(?is)^with\b", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    names = {p.stem for d in _DIRS for p in d.glob("*.sql")} | set(SAME_AS)
    return sorted(n for n in names if n != "first_copies")
