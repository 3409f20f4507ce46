"""Reference SQL for the deterministic jobs, to cross-check them on another engine.

Each ``sql/<name>.sql`` file states, in plain SQL over the market tables
(registered as views under their table names), what the job of the same
name returns.  A file may embed another as a subquery with ``{{name}}``;
the text returned here has every such reference expanded, so each query is
self-contained.  The SQL is a specification for tests, not an execution
path: the jobs themselves run on Spark.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{([\w/]+)\}\}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The self-contained SQL text of job ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        return _strip_comments(reference_sql(match.group(1))).strip()

    return _INCLUDE.sub(expand, text)


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
