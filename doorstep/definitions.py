"""Load the reference SQL definitions stored alongside the jobs.

`<job>.sql` defines a job's expected output in DuckDB SQL, written for clarity rather than
scale. The tests compare every job with its definition. A definition can include another
as a subquery with `${name}`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_sql_definitions() -> list[str]:
    return sorted(path.stem for path in _PACKAGE_DIR.rglob("*.sql"))


def load_sql_definition(name: str) -> str:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
