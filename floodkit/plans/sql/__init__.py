"""Reference SQL, one file per query, stating in plain SQL what the query returns.

Each file is written for DuckDB over the input tables registered as views under
their own names. The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Every reference statement, keyed by the name of the query it describes."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
