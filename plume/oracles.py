"""Reference SQL of the queries whose result plain SQL can state (DuckDB dialect).

The statements live as ``.sql`` files in ``plume/operators/sql``: one shared
file of cleaning steps (common table expressions) and one file per query,
named after the query. Each composed statement reads the input tables as
views named after them (firing_runs, sensor_samples, series_files). The test
suite compares the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
SHARED_STEPS = "sample_cleaning_steps"


def _load() -> dict[str, str]:
    steps = (SQL_DIR / f"{SHARED_STEPS}.sql").read_text()
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.stem == SHARED_STEPS:
            continue
        body = f.read_text().strip()
        out[f.stem] = f"{steps.rstrip()}\n{body}\n"
    return out


ORACLE_SQL: dict[str, str] = _load()
