"""Reference SQL (DuckDB dialect) stating what each job returns with its default parameters.

The statements read the source tables registered as views under their own
names.  The test suite runs them next to the Spark jobs and compares the
results row for row.

A statement may include another one as ``{{name}}`` or, with other
parameters, ``{{name db=ledger_2025 days=400}}``: the included text has its
database literal and look-back length replaced (``days=-1`` drops the window).  This keeps one statement
per extract instead of a copy per parameter set.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)((?:\s+\w+=[\w-]+)*)\}\}")
DEFAULT_DB = "ledger_2026"
DEFAULT_DAYS = 7


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str, db: str = DEFAULT_DB, days: int = DEFAULT_DAYS) -> str:
    return expand(_raw(name), db, days)


def expand(text: str, db: str = DEFAULT_DB, days: int = DEFAULT_DAYS) -> str:
    """Resolve ``{{name ...}}`` includes in a statement and apply the parameters."""

    def _one(m: re.Match) -> str:
        params = dict(p.split("=", 1) for p in m.group(2).split())
        sub = load(m.group(1), params.get("db", db), int(params.get("days", days)))
        return f"({sub})"

    text = _INCLUDE.sub(_one, text)
    if days < 0:
        text = re.sub(r"COALESCE\(DatSave, DatCreate\) >= TIMESTAMP '[^']*' - INTERVAL \d+ DAY", "TRUE", text)
    text = text.replace(f"'{DEFAULT_DB}'", f"'{db}'").replace(f"INTERVAL {DEFAULT_DAYS} DAY", f"INTERVAL {days} DAY")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
