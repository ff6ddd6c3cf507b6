"""Each query's result stated once more in plain SQL, for DuckDB to check it against.

A statement is the file ``sql/<query name>.sql`` beside the query's code. It reads the input
tables by name, and may read other statements that it lists in a ``-- uses:`` line. Listing one
as ``statement as table`` puts it in the place of an input table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> set[str]:
    return set(_texts())


def build_sql(name: str) -> str:
    """One self-contained statement, with all that it uses as common table expressions."""
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        source, _, alias = step.partition(" as ")
        text = _texts()[source]
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                include(used)
        steps.setdefault(step, f"{alias or source} AS (\n{text})")

    include(name)
    return "WITH " + ",\n".join(steps.values()) + f"\nSELECT * FROM {name}"
