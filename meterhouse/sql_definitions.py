"""Reference SQL definitions of each job's output, in the DuckDB dialect.

Each `.sql` file is stored next to the job it describes and favours clarity over speed; tests
compare their results. A `${name}` placeholder expands to the statement in `name.sql` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def read_sql_definition(name: str) -> str:
    """Return a self-contained query over the landing tables, with all placeholders expanded."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{read_sql_definition(match[1])})", template
    )
