"""Reference definitions of each result in plain DuckDB SQL, not optimized for scale.

Each package stores these statements in its ``sql`` directory, and the tests validate the Spark jobs
against them. A statement reads the input tables by name and may include another as ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return {path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the statement ``name``, recursively expanding its includes as subqueries."""
    (path,) = PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
