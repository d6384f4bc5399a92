"""Reference SQL for DuckDB that states what each report returns.

``layers.sql`` rebuilds the raw, clean and summary layers from the delivered
tables as one WITH clause; each report's own file continues it. The texts are
used to test the Spark reports against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
LAYERS = "layers"


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != LAYERS)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one report over views of the delivered tables."""
    layers = (SQL_DIR / f"{LAYERS}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return layers.rstrip() + "\n" + body
