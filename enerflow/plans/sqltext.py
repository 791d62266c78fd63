"""Assemble reference SQL (DuckDB dialect) from named common table expressions.

The reference SQL beside each plan states, in plain SQL over the raw tables,
what the plan returns; the tests run it on DuckDB and compare. Fragments are
``name AS (...)`` texts; ``with_ctes`` joins the ones a query needs.
"""

from __future__ import annotations


def with_ctes(*fragments: str, select: str) -> str:
    """``WITH f1, f2, ... select`` with duplicate fragments removed, in order."""
    seen: list[str] = []
    for frag in fragments:
        if frag not in seen:
            seen.append(frag)
    if not seen:
        return select
    return "WITH " + ",\n".join(seen) + "\n" + select
