"""Reference SQL that specifies each query's result independently of the Spark implementation.

The files live in the ``sql`` folder next to each query's code, target DuckDB and serve as tests.
A file declares its dependencies with ``-- uses: first, second``. An additional
``-- where old is: new`` directive makes those dependencies read ``new`` instead of ``old``.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBSTITUTION_PATTERN = re.compile(r"^-- where (\w+) is: (\w+)$", re.MULTILINE)


class StatementRegistry:
    """Registry of the SQL files in this package and under ``extra_dirs``, keyed by file stem."""

    def __init__(self, *extra_dirs: Path):
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for directory in (Path(__file__).parent, *extra_dirs)
            for path in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str, **substitutions: str) -> str:
        """Return the named query as a self-contained statement, with its dependencies as CTEs."""
        query = self._texts[name]
        substitutions.update(_SUBSTITUTION_PATTERN.findall(query))
        ctes = [
            f"{dependency} AS (\n{self.sql(substitutions.get(dependency, dependency), **substitutions)})"
            for line in _USES_PATTERN.findall(query)
            for dependency in line.split(", ")
        ]
        return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
