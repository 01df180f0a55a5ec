"""Reference implementations of each query in plain DuckDB SQL, used to cross-check it in tests.

The files live in each package's `sql` folder and refer to the input tables by name. A file
declares dependencies with header lines such as `-- uses: import_leads AS leads, build_cube`.
Each dependency becomes a common table expression, so one aliased to a table's name shadows that
table in everything that follows.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def crosscheck_files() -> dict[str, Path]:
    """Return the path of every reference SQL file, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def crosscheck_sql(name: str) -> str:
    """Return the reference SQL for `name` with its dependencies inlined."""
    return with_dependencies(crosscheck_files()[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies declared in `statement` as common table expressions."""
    dependencies = [
        entry.split()
        for line in _USES_PATTERN.findall(statement)
        for entry in line.split(",")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{crosscheck_sql(tokens[0])}\n)" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_USES_PATTERN.sub('', statement)})"
