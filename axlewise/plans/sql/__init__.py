"""Reference implementations of the jobs in DuckDB SQL. Tests check each job's output against its statement.

``<job>.sql`` reads the tables as views of the same names, in a UTC session. A ``${name}`` placeholder expands
to ``fragments/<name>.sql`` or to another job's statement. None of this runs on Spark.
"""

import re
from importlib import resources

_FOLDER = resources.files(__name__)


def load_statement(name: str) -> str:
    """Load the SQL statement or fragment ``name`` and recursively expand its placeholders."""
    file = _FOLDER / f"{name}.sql"
    if not file.is_file():
        file = _FOLDER / "fragments" / f"{name}.sql"
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_statement(match[1]),
        file.read_text("utf-8").strip(),
    )


def load_statements() -> dict[str, str]:
    """Load all available reference statements, keyed by job name."""
    jobs = sorted(
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    )
    return {job: load_statement(job) for job in jobs}
