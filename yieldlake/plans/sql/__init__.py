"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes, over the stored tables registered as views under their
own names, the same rows as the job of the same name.  The test suite runs
both and compares them; the SQL is written independently of the Spark plans
(windows where the jobs use grouped maxima, and the other way round).
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"__([A-Z][A-Z0-9_]*)__")


def reference_sql(name: str) -> str:
    """The SQL of ``name``; ``__OTHER__`` stands for the SQL of ``other`` as a subquery."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1).lower()), text)


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
