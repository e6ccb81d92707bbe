"""Row filters of the extracts.

Each is a plain predicate so Catalyst can push it into the Parquet scan.
The look-back window is written in its ``OR`` form on purpose:
``coalesce(DatSave, DatCreate) >= cutoff`` is not pushed down, while the
equivalent disjunction is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import lookback_cutoff


def lookback_predicate(as_of: dt.datetime, days_back: int, saved: str = "DatSave", created: str = "DatCreate") -> Column:
    """Saved on or after the cut-off, or never saved and created on or after it."""
    cut = lookback_cutoff(as_of, days_back)
    return (F.col(saved) >= cut) | (F.col(saved).isNull() & (F.col(created) >= cut))


def filter_lookback(heads: DataFrame, as_of: dt.datetime, days_back: int) -> DataFrame:
    """Documents saved, or else created, within ``days_back`` days before ``as_of``; no upper bound."""
    return heads.where(lookback_predicate(as_of, days_back))


def filter_coded_lines(lines: DataFrame, code: str = "Kod") -> DataFrame:
    """Lines that carry an item code; an empty code is still a code."""
    return lines.where(F.col(code).isNotNull())


def filter_visible(cards: DataFrame, flag: str = "VPrViditelnostBI") -> DataFrame:
    """Stock cards flagged for reporting; a missing flag counts as not flagged."""
    return cards.where(F.col(flag).cast("int") == 1)


def filter_live_lots(lots: DataFrame, balance: str = "StavVC", expiry: str = "DatExp") -> DataFrame:
    """Lots with a non-zero balance and a known expiry; negative and expired lots stay."""
    return lots.where((F.col(balance) != 0) & F.col(expiry).isNotNull())


def since_mark_predicate(mark: dt.date, date_col: str = "Datum") -> Column:
    """Document date on or after a stored mark (inclusive); NULL dates fail."""
    return F.col(date_col) >= F.lit(dt.datetime(mark.year, mark.month, mark.day)).cast("timestamp_ntz")
