"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state exactly.

``base.sql`` restates the cleaning, rollups and fact table as common table
expressions over the raw tables; every other file is one report written
against those names.  ``reference_sql()`` returns name -> complete statement.
Tests run the statements on DuckDB over the same Parquet tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    base = (_HERE / "base.sql").read_text().strip().rstrip(",")
    out = {}
    for f in sorted(_HERE.glob("*.sql")):
        if f.stem == "base":
            continue
        body = f.read_text().strip()
        if body[:5].upper() == "WITH ":
            out[f.stem] = f"WITH {base},\n{body[5:]}"
        else:
            out[f.stem] = f"WITH {base}\n{body}"
    return out
