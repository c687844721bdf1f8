"""Reference implementations of the exact queries in plain DuckDB SQL.

These statements use brute-force pairwise comparisons and never run on Spark. They serve as
documentation and as test oracles for the Spark jobs. Each file is a single SELECT over the input
tables and other files, which it references as tables, and may call the macros in `SQL_MACROS`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

SQL_MACROS = {
    "haversine": (
        "(12742 * asin(sqrt(least(1, pow(sin(radians({2} - {0}) / 2), 2)"
        " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2)))))"
    ),
    # DuckDB computes edit distance on bytes, so encode the upper-cased text as one byte per letter.
    "spelling": (
        "struct_pack(letters := length({0}), bytes := translate(upper(replace({0}, 'ß', 'SS')),"
        " (SELECT wide FROM alphabet), (SELECT narrow FROM alphabet)))"
    ),
    "similarity": (
        "((1000000 - round(1000000 * levenshtein({0}.bytes, {1}.bytes)"
        " / greatest({0}.letters, {1}.letters, 1))) / 1000000)"
    ),
    "in_mainland": "({0} BETWEEN 41 AND 51.5 AND {1} BETWEEN -5.5 AND 10)",
    "rounded_percent": "(round(10000 * {0} / nullif({1}, 0)) / 100)",
    "run_time": "TIMESTAMPTZ '2025-11-10 06:00:00+00'",
}
MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL of every file, keyed by name, with macros expanded."""

    def expand_macro(match: re.Match) -> str:
        return SQL_MACROS[match[1]].format(*map(str.strip, match[2].split(",")))

    return {
        file.name.removesuffix(".sql"): MACRO_CALL_PATTERN.sub(
            expand_macro, file.read_text("utf-8")
        )
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


@cache
def steps(name: str) -> tuple[str, ...]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    dependencies = (
        step
        for table in referenced_tables
        if table in definitions()
        for step in steps(table)
    )
    return tuple(dict.fromkeys((*dependencies, name)))


def statement(name: str) -> str:
    """Build a self-contained statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{definitions()[step]})" for step in steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
