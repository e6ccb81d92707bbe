"""Column functions used by the extracts: keys, labels, fallbacks and the window cut-off.

All of them return native Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice type codes and their labels, as the ERP names them.  The last
# label has no accent on its final letter in the source system.
DOCUMENT_TYPE_LABELS = {
    1: "faktura vydaná",
    4: "zálohová faktura vydaná",
    5: "pohledávky",
    8: "opravný daňový doklad k faktuře vydané",
    11: "faktura přijatá",
    14: "zálohová faktura přijatá",
    15: "závazky",
    18: "opravný daňový doklad k faktuře přijate",
}
OTHER_DOCUMENT_TYPE = "(jiné)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefixed_key(prefix: str, line_id: str | Column) -> Column:
    """``<prefix><line id>``; a missing line id gives the bare prefix, never NULL."""
    return F.concat(F.lit(prefix), F.coalesce(_col(line_id).cast("string"), F.lit("")))


def decode_document_type(code: str | Column) -> Column:
    """Label of an invoice type code; unknown codes and NULL give ``(jiné)``."""
    c = _col(code)
    expr = None
    for value, label in DOCUMENT_TYPE_LABELS.items():
        expr = (F.when(c == value, label) if expr is None else expr.when(c == value, label))
    return expr.otherwise(OTHER_DOCUMENT_TYPE)


def truncate_to_date(ts: str | Column) -> Column:
    """The calendar date of a zone-less timestamp (no time-zone shift)."""
    return _col(ts).cast("date")


def nonzero(ref: str | Column) -> Column:
    """A reference value, with 0 ("unset") turned into NULL."""
    c = _col(ref)
    return F.when(c != 0, c)


def inherit_reference(line_ref: str | Column, header_ref: str | Column) -> Column:
    """The line's reference unless NULL or 0, else the header's unless NULL or 0."""
    return F.coalesce(nonzero(line_ref), nonzero(header_ref))


def coalesce_default(*values: str | Column) -> Column:
    """First non-NULL value; empty strings count as values."""
    return F.coalesce(*[_col(v) for v in values])


def company_if_registered(dic: str | Column, firma: str | Column, firma2: str | Column) -> Column:
    """Company name (or its second line) only for partners with a VAT number."""
    return F.when(_col(dic).isNotNull(), F.coalesce(_col(firma), _col(firma2)))


def lookback_cutoff(as_of: dt.datetime, days_back: int) -> Column:
    """``as_of`` minus ``days_back`` whole days, time of day kept, as a zone-less literal."""
    return F.lit(as_of - dt.timedelta(days=int(days_back))).cast("timestamp_ntz")


def as_timestamp_literal(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a user-given instant (datetime, date or ISO text) to a naive datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime(value.year, value.month, value.day)
