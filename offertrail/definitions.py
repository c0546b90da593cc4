"""Reference SQL definitions of the jobs' outputs, in the DuckDB dialect.

``NAME.sql`` is stored next to the job ``NAME``. It favors obvious correctness over performance,
and the tests compare each job against it. A ``-- uses: a, b`` directive prepends the CTEs in
``sources/a.sql`` and ``sources/b.sql`` to the statement.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^ *-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(job_name: str, search_dir: Path = PACKAGE_DIR) -> str:
    """Find a job's SQL file recursively under ``search_dir`` and return the expanded statement."""
    (path,) = search_dir.rglob(f"{job_name}.sql")
    return expand_shared_ctes(path.read_text(encoding="utf-8"))


def expand_shared_ctes(statement: str) -> str:
    """Replace a statement's ``uses`` directive with the CTEs it references."""
    uses_match = _USES_PATTERN.search(statement)
    if not uses_match:
        return statement
    ctes = [
        (PACKAGE_DIR / "sources" / f"{fragment.strip()}.sql")
        .read_text(encoding="utf-8")
        .strip()
        for fragment in uses_match.group(1).split(",")
    ]
    return (
        "WITH\n"
        + ",\n".join(ctes)
        + f"\nSELECT * FROM ({_USES_PATTERN.sub('', statement)}\n)"
    )
