"""DuckDB statements of what the queries return, over views named like the tables.

They state results in plain SQL so tests can compare the Spark jobs with an
independent formulation. A file whose first line is ``-- after: <name>``
continues the CTE list of that shared file (``records_text`` or
``tokens_text`` followed by ``decoded``).
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent
SHARED = {"records_text", "tokens_text", "decoded", "rules"}


@lru_cache(maxsize=None)
def load(name: str) -> str:
    """The full statement for ``name``, shared prefixes included."""
    text = (HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- after:"):
        parts = [p.strip() for p in first[len("-- after:"):].split(",")]
        prefix = "".join(load(p) for p in parts)
        return prefix + "\n".join(text.splitlines()[1:]) + "\n"
    return text


def statements() -> dict[str, str]:
    """Every query statement by query name."""
    return {p.stem: load(p.stem) for p in sorted(HERE.glob("*.sql")) if p.stem not in SHARED}
