"""What partners were in earlier years, which targets that are upserted forget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.operators.joins import join_lookup
from ledgerlift.sources.tables import SourceTables


def partner_tax_history(tables: SourceTables, dbs: Sequence[str]) -> DataFrame:
    """Runs of databases, oldest first in ``dbs``, in which a partner kept its country and VAT registration.

    A run also ends where a database lacks the partner.  ``tables`` may come from
    one namespace per database, whose tables need no ``db`` column.
    """
    names = F.array(*map(F.lit, dbs))
    partners = tables.scoped("partners", dbs).select("db", "ID", "RefZeme", F.col("DIC").isNotNull().alias("registered"))
    states = join_lookup(partners, tables.table("code_lists"), "country", F.col("RefZeme"), land="IDS").select(
        F.col("ID").alias("partner_id"), F.array_position(names, F.col("db")).cast("int").alias("year"),
        F.coalesce("land", F.lit("CZ")).alias("KodZeme"), "registered")
    # A partner has at most one row for each database.
    by_year = Window.partitionBy("partner_id").orderBy("year")
    state = F.struct("KodZeme", "registered")
    goes_on = (F.lag("year").over(by_year) == F.col("year") - 1) & (F.lag(state).over(by_year) == state)
    runs = states.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "run", F.sum("starts").over(by_year))
    return runs.groupBy("partner_id", "run", "KodZeme", "registered").agg(
        F.min("year").alias("first"), F.max("year").alias("last")
    ).select(
        "partner_id", F.element_at(names, F.col("first")).alias("from_db"), F.element_at(names, F.col("last")).alias("to_db"),
        (F.col("last") - F.col("first") + 1).alias("databases"), "KodZeme", "registered",
        (F.col("last") == len(dbs)).alias("current"))
