"""User-written extracts in Spark SQL.

A user extract is a ``.sql`` file whose stem names its target table.  It
reads the ERP tables by their logical names, already restricted to one
source database, and may use the named parameters ``:days_back`` (an
integer) and ``:as_of`` (a zone-less timestamp) for its look-back window.
Spark parses and plans the text like any other query, so filters still
reach the scans.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame

from ledgerlift.sources.tables import ERP_TABLES, SourceTables, namespace_scan


def target_name(path: str) -> str:
    """The target a user extract file loads: its file name without extension."""
    return os.path.splitext(os.path.basename(path))[0]


def run_sql_extract(
    tables: SourceTables, sql_text: str, database: str, as_of: dt.datetime, days_back: int
) -> DataFrame:
    """Run user SQL over the tables of one database with the look-back parameters bound.

    The tables are named for this statement only: views of the caller with the
    same names stay as they are, and extracts can run side by side.
    """
    spark = tables.spark
    views = {name: f"_source_{uuid.uuid4().hex}" for name in ERP_TABLES}
    args = {name: value for name, value in (("days_back", int(days_back)), ("as_of", as_of)) if f":{name}" in sql_text}
    named = ", ".join(f"{name} AS (SELECT * FROM {view})" for name, view in views.items())
    try:
        for name, view in views.items():
            namespace_scan(tables, name, database).createTempView(view)
        return spark.sql(f"WITH {named} SELECT * FROM (\n{sql_text.strip().rstrip(';')}\n)", args=args or None)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def run_sql_extract_file(
    tables: SourceTables, path: str, database: str, as_of: dt.datetime, days_back: int
) -> tuple[str, DataFrame]:
    """``(target name, rows)`` of a user extract file."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return target_name(path), run_sql_extract(tables, text, database, as_of, days_back)
