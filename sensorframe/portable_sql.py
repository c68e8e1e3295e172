"""Plain DuckDB statements of what the jobs compute, for checking them on a sample of the data."""

import re
from pathlib import Path

SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def portable_sql(name: str) -> str:
    """The statement in `sql/<name>.sql` beside its job; `${other}` in it stands for another one, as a subquery."""
    text = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda other: f"(\n{portable_sql(other[1])})", text)
