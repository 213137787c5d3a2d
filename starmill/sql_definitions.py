"""What the jobs return, stated again in DuckDB's SQL so that tests can compare two independent versions.

Each ``sql/<name>.sql`` beside a job's code is one query over the raw tables. It may use the results of
other files by name, which it lists at its top as ``-- uses: name, name``.
"""

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}


def sql_definition(name: str) -> str:
    """One self-contained query for the result called ``name``."""
    steps: dict[str, str] = {}
    _add_with_dependencies(name, steps)
    named = ",\n".join(f"{step} AS (\n{query})" for step, query in steps.items())
    return f"WITH {named}\nSELECT * FROM {name}"


def _add_with_dependencies(name: str, steps: dict[str, str]) -> None:
    query = SQL_FILES[name].read_text(encoding="utf-8")
    for names in USES_PATTERN.findall(query):
        for used in names.split(", "):
            _add_with_dependencies(used, steps)
    steps.setdefault(name, query)
