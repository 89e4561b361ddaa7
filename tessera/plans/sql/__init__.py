"""DuckDB statements stating what some jobs return, over views named like the tables.

Each ``NAME.sql`` file describes the result of the job of the same name; the test
suite runs it next to the Spark job and compares the two row multisets.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The statement of ``name``; ``{{other}}`` inside it is replaced by the statement of
    ``other``, so results built on another job's result can reuse its definition."""
    text = (_HERE / f"{name}.sql").read_text()
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + other + "}}", "\n" + statement(other) + "\n")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
