"""Reference SQL (DuckDB dialect) stating what each report returns.

Each file is named for the table it computes and reads the landed tables as
views under their own names.  The test suite runs it next to the Spark job and
compares the results; it is a statement of expected results, not an execution path.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The SQL of ``name``; ``{{other}}`` inside it is replaced by the SQL of ``other``."""
    return expand(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def expand(text: str) -> str:
    """Replace every ``{{name}}`` in ``text`` by the SQL of ``name``."""
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + other + "}}", load(other))
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
