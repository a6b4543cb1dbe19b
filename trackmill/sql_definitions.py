"""Reference SQL for validating the results of each exact query in DuckDB.

Each package keeps its definitions in a `sql` directory. They are written for clarity rather than
speed and share no code with the Spark jobs. A definition references another by its file name.
"""

import re
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """SQL definitions loaded from this package and any `sql` directories under `extra_roots`."""

    def __init__(self, *extra_roots: Path) -> None:
        roots = (Path(__file__).parent, *extra_roots)
        files = (file for root in roots for file in root.glob("*/sql/*.sql"))
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query over the catalogue tables, with dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})" for cte in self._steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        sources = [
            source
            for source in _SOURCE_TABLE_PATTERN.findall(self._texts[name])
            if source in self
        ]
        dependencies = [cte for source in sources for cte in self._steps(source)]
        return list(dict.fromkeys([*dependencies, name]))
