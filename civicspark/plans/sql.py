"""Helpers that spell out, in plain SQL text, the exact percentage arithmetic used by the
cross-check queries kept beside each plan (the ``*_SQL`` constants of the plan modules).

The SQL texts are independent statements of what each job returns: they run on any engine
that reads the warehouse tables as views under their own names, and the tests compare them
with the Spark jobs.
"""

from __future__ import annotations


def exact_pct(num: str, den: str, digits: int = 2, scale: int = 100) -> str:
    """SQL for ``num / den * scale`` rounded half away from zero, in integer arithmetic."""
    m = scale * 10**digits
    n = f"CAST({num} AS BIGINT)"
    d = f"CAST({den} AS BIGINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((abs({n}) * {2 * m} + abs({d})) // (2 * abs({d}))) / {float(10**digits)} END)"
    )
