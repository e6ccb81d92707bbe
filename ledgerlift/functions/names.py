"""Column-name rules: unique names and the type a name implies.

These act on schemas (a handful of names per table), never on rows.
"""

from __future__ import annotations

import re

_SUFFIX = re.compile(r"^(.*)_\d+$")

# Base names whose columns become timestamps, and those that become doubles.
# Matching is case-sensitive; every other name becomes text.
TIMESTAMP_NAMES = ("Datum",)
DOUBLE_NAMES = ("Mnozstvi", "KcJedn", "Kc", "Pocet", "Cena")


def unique_column_names(names: list[str]) -> list[str]:
    """Suffix repeated names by position so every name is unique, ignoring case.

    The first occurrence keeps its name.  A later occurrence of a name
    already used becomes ``name_k``; ``k`` counts that name's repeats from 1
    and skips values whose ``name_k`` is itself taken.
    ``A, B, A, A, C`` gives ``A, B, A_1, A_2, C``.
    """
    used: set[str] = set()
    repeats: dict[str, int] = {}
    out: list[str] = []
    for name in names:
        key = name.lower()
        if key not in used:
            used.add(key)
            out.append(name)
            continue
        k = repeats.get(key, 0)
        while True:
            k += 1
            candidate = f"{name}_{k}"
            if candidate.lower() not in used:
                break
        repeats[key] = k
        used.add(candidate.lower())
        out.append(candidate)
    return out


def base_name(name: str) -> str:
    """The name without one trailing ``_<digits>``."""
    m = _SUFFIX.match(name)
    return m.group(1) if m else name


def target_kind(name: str) -> str:
    """``timestamp``, ``double`` or ``string``, chosen from the column name alone."""
    base = base_name(name)
    if base in TIMESTAMP_NAMES:
        return "timestamp"
    if base in DOUBLE_NAMES:
        return "double"
    return "string"
