"""The eight flattening extracts: four document families and four stock views.

Each builder returns the extract's columns plus ``db`` (the source
database), so one plan serves one database, several, or all of them; the
public functions take one database and drop ``db``.

Plan shape for the document families: the header window and the database
restriction are pushed into the header scan.  With a short window, the lines are
joined to the few headers left before anything else, so Spark can broadcast
the headers and the lines of other documents are never shuffled.  Otherwise, as
in a backfill, partner, country, payment, till and warehouse are looked up at header grain
first (headers are several times fewer than lines).  Activity and cost centre,
with their fallback to the header, depend on the line and come last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import (
    company_if_registered,
    decode_document_type,
    inherit_reference,
    prefixed_key,
    truncate_to_date,
)
from ledgerlift.operators.filters import lookback_predicate, since_mark_predicate
from ledgerlift.operators.joins import code_list, join_header_lines, join_recent_lines, lookup, partner_dim
from ledgerlift.settings import CURRENT_DB, DAYS_BACK, DEFAULT_AS_OF
from ledgerlift.sources.tables import SourceTables, database_predicate

# A window of more days takes in a good part of all documents.
LONG_WINDOW = 366

Databases = str | Iterable[str] | None


@dataclass(frozen=True)
class DocumentFamily:
    name: str
    heads: str
    rows: str
    prefix: str
    agenda: str
    columns: tuple[str, ...]
    direction: str | None = None
    coded_only: bool = True


_COMMON_HEAD = ("ID", "Agenda")
_COMMON_BODY = (
    "CisloDokladu", "Datum", "RefCin", "KodCinnost", "Cinnost", "RefStr", "KodStredisko", "Stredisko",
)
_PARTNER = ("Firma", "RefZeme", "KodZeme")

INVOICE_COLUMNS = (
    *_COMMON_HEAD, "TypDokladu", *_COMMON_BODY, "RelStorn", "RefAD", "Kod", "SText", "VCislo",
    "Mnozstvi", "Prenes", "KcJedn", "Sleva", "Kc", *_PARTNER,
)
TILL_SALE_COLUMNS = (
    *_COMMON_HEAD, *_COMMON_BODY, "RelStorn", "RefAD", "Kod", "SText", "VCislo",
    "Mnozstvi", "KcJedn", "Sleva", "Kc", *_PARTNER,
    "Pozn", "Pozn2", "TypUhrady", "KodKasa", "Kasa", "Firma_1", "Jmeno", "HlavickaSText",
)
MOVE_COLUMNS = (
    *_COMMON_HEAD, *_COMMON_BODY, "RefSklad", "KodSklad", "Sklad", "RelStorn", "RefAD", "AUcet",
    "Kod", "SText", "VCislo", "Mnozstvi", "Prenes", "KcJedn", "Sleva", "Kc", *_PARTNER,
)

INVOICES = DocumentFamily("invoice_lines", "fa_heads", "fa_rows", "FA-", "faktury", INVOICE_COLUMNS, coded_only=False)
TILL_SALES = DocumentFamily("till_sale_lines", "ph_heads", "ph_rows", "PH-", "prodejky", TILL_SALE_COLUMNS)
GOODS_RECEIPTS = DocumentFamily(
    "goods_receipt_lines", "move_heads", "move_rows", "SKPP-", "příjemky", MOVE_COLUMNS, direction="in"
)
GOODS_ISSUES = DocumentFamily(
    "goods_issue_lines", "move_heads", "move_rows", "SKPV-", "výdejky", MOVE_COLUMNS, direction="out"
)
DOCUMENT_FAMILIES = (INVOICES, TILL_SALES, GOODS_RECEIPTS, GOODS_ISSUES)


def _and(a, b):
    return b if a is None else a & b


def _codes(tables: SourceTables, name: str, prefix: str) -> DataFrame:
    return tables.memo(f"codes:{name}:{prefix}", lambda: code_list(tables.table("code_lists"), name, prefix))


def _partners(tables: SourceTables) -> DataFrame:
    return tables.memo("partners:_p_", lambda: partner_dim(tables.table("partners")))


def _header_lookups(tables: SourceTables, family: DocumentFamily, heads: DataFrame) -> DataFrame:
    """Partner, country, payment, till and warehouse of each header."""
    h = lookup(heads, _partners(tables), "_p_", F.col("RefAD"))
    h = lookup(h, _codes(tables, "country", "_z_"), "_z_", F.col("_p_RefZeme"))
    if family is TILL_SALES:
        h = lookup(h, _codes(tables, "payment", "_u_"), "_u_", F.col("RelForUh"))
        h = lookup(h, _codes(tables, "till", "_k_"), "_k_", F.col("RefKasa"))
    if family.direction is not None:
        h = lookup(h, _codes(tables, "warehouse", "_w_"), "_w_", F.col("RefSklad"))
    return h


def document_lines(
    tables: SourceTables,
    family: DocumentFamily,
    dbs: Databases = CURRENT_DB,
    as_of: dt.datetime | None = DEFAULT_AS_OF,
    days_back: int | None = DAYS_BACK,
    since: dt.date | None = None,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per document line (plus ``db``) for one family.

    ``days_back=None`` disables the look-back window.  ``since`` keeps only
    documents dated on or after that day (a stored watermark).  Invoices
    keep headers without lines; the other families keep coded lines only
    (an empty code is kept) and so drop headers without such lines.
    ``carry`` adds columns made from the header's own.
    """
    cond = database_predicate(dbs)
    if family.direction is not None:
        cond = _and(cond, F.col("Direction") == family.direction)
    if days_back is not None:
        cond = _and(cond, lookback_predicate(as_of, days_back))
    if since is not None:
        cond = _and(cond, since_mark_predicate(since))
    heads = tables.table(family.heads)
    heads = heads.where(cond) if cond is not None else heads

    lines = tables.table(family.rows)
    line_cond = database_predicate(dbs, "db")
    if family.coded_only:
        line_cond = _and(line_cond, F.col("Kod").isNotNull())
    lines = lines.where(line_cond) if line_cond is not None else lines
    how = "inner" if family.coded_only else "left"
    if since is None and (days_back is None or days_back > LONG_WINDOW):
        joined = join_header_lines(_header_lookups(tables, family, heads), lines, how)
    else:
        joined = _header_lookups(tables, family, join_recent_lines(heads, lines, how))

    ref_cin = inherit_reference("r_RefCin", "RefCin")
    ref_str = inherit_reference("r_RefStr", "RefStr")
    joined = lookup(joined, _codes(tables, "activity", "_a_"), "_a_", ref_cin)
    joined = lookup(joined, _codes(tables, "centre", "_c_"), "_c_", ref_str)

    exprs = {
        "ID": prefixed_key(family.prefix, "r_ID"),
        "Agenda": F.lit(family.agenda),
        "TypDokladu": decode_document_type("RelTpFak") if family is INVOICES else None,
        "CisloDokladu": F.col("Cislo"),
        "Datum": truncate_to_date("Datum"),
        "RefCin": ref_cin,
        "KodCinnost": F.col("_a_IDS"),
        "Cinnost": F.col("_a_SText"),
        "RefStr": ref_str,
        "KodStredisko": F.col("_c_IDS"),
        "Stredisko": F.col("_c_SText"),
        "RelStorn": F.col("RelStorn"),
        "RefAD": F.col("RefAD"),
        "Kod": F.col("r_Kod"),
        "SText": F.col("r_SText"),
        "VCislo": F.col("r_VCislo"),
        "Mnozstvi": F.col("r_Mnozstvi"),
        "KcJedn": F.col("r_KcJedn"),
        "Sleva": F.col("r_Sleva"),
        "Kc": F.col("r_Kc"),
        "Firma": company_if_registered("_p_DIC", "_p_Firma", "_p_Firma2"),
        "RefZeme": F.col("_p_RefZeme"),
        "KodZeme": F.coalesce(F.col("_z_IDS"), F.lit("CZ")),
    }
    if "Prenes" in family.columns:
        exprs["Prenes"] = F.col("r_Prenes")
    if family is TILL_SALES:
        exprs.update(
            Pozn=F.col("Pozn"),
            Pozn2=F.col("Pozn2"),
            TypUhrady=F.col("_u_IDS"),
            KodKasa=F.col("_k_IDS"),
            Kasa=F.col("_k_SText"),
            Firma_1=F.col("Firma"),
            Jmeno=F.col("Jmeno"),
            HlavickaSText=F.col("SText"),
        )
    if family.direction is not None:
        exprs.update(
            RefSklad=F.col("RefSklad"),
            KodSklad=F.col("_w_IDS"),
            Sklad=F.col("_w_SText"),
            AUcet=F.coalesce(F.col("r_AUcet"), F.col("AUcet")),
        )
    extra = [value.alias(name) for name, value in (carry or {}).items()]
    return joined.select(F.col("db"), *[exprs[c].alias(c) for c in family.columns], *extra)


# ------------------------------------------------------------------ stock --

STOCK_LEVEL_COLUMNS = ("IDS", "EAN", "Nazev", "StavZ", "MinLim", "sklad_zkratka", "sklad_nazev")
STOCK_PRICE_COLUMNS = ("IDS", "EAN", "Nazev", "sklad_zkratka", "sklad_nazev", "typ_ceny", "prodejni_cena", "rabat")
STOCK_ATTRIBUTE_COLUMNS = (
    "IDS", "EAN", "Nazev", "StavZ", "MinLim", "sklad_zkratka", "sklad_nazev",
    "typ", "znacka", "kategorie", "druh", "velikost_baleni", "viditelnost_bi", "VNakup",
)
STOCK_LOT_COLUMNS = (
    "IDS", "EAN", "Nazev", "sklad_zkratka", "sklad_nazev", "sarze", "datum_expirace", "stav_vc", "stav_odloz_vc",
)

# Roles of the shared attribute list on a stock card: output column and reference column.
ATTRIBUTE_ROLES = (
    ("typ", "RefVPrZasTyp"),
    ("znacka", "RefVPrZasZnacka"),
    ("kategorie", "RefVPrZasKategor"),
    ("druh", "RefVPrZasDruh"),
    ("velikost_baleni", "RefVPrDistBal"),
)


def _cards_with_warehouse(tables: SourceTables, dbs: Databases, visible_only: bool = False) -> DataFrame:
    cond = database_predicate(dbs)
    if visible_only:
        cond = _and(cond, F.col("VPrViditelnostBI").cast("int") == 1)
    cards = tables.table("stock_cards")
    cards = cards.where(cond) if cond is not None else cards
    return lookup(cards, _codes(tables, "warehouse", "_w_"), "_w_", F.col("RefSklad"))


def _warehouse() -> tuple:
    return F.col("_w_IDS").alias("sklad_zkratka"), F.col("_w_SText").alias("sklad_nazev")


def stock_levels_frame(tables: SourceTables, dbs: Databases = CURRENT_DB) -> DataFrame:
    cards = _cards_with_warehouse(tables, dbs)
    return cards.select("db", "IDS", "EAN", "Nazev", "StavZ", "MinLim", *_warehouse())


def stock_prices_frame(tables: SourceTables, dbs: Databases = CURRENT_DB) -> DataFrame:
    cards = _cards_with_warehouse(tables, dbs, visible_only=True)
    prices = tables.scoped("card_prices", dbs).select(
        F.col("db").alias("c_db"), F.col("RefAg").alias("c_RefAg"), "RefSkCeny", "ProdejC", "Rabat"
    )
    joined = cards.join(prices, (F.col("db") == F.col("c_db")) & (F.col("ID") == F.col("c_RefAg")), "left")
    joined = lookup(joined, _codes(tables, "price_list", "_l_"), "_l_", F.col("RefSkCeny"))
    return joined.select(
        "db", "IDS", "EAN", "Nazev", *_warehouse(), F.col("_l_IDS").alias("typ_ceny"),
        F.col("ProdejC").alias("prodejni_cena"), F.col("Rabat").alias("rabat"),
    )


def stock_attributes_frame(tables: SourceTables, dbs: Databases = CURRENT_DB) -> DataFrame:
    cards = _cards_with_warehouse(tables, dbs)
    for i, (_, ref) in enumerate(ATTRIBUTE_ROLES):
        prefix = f"_v{i}_"
        cards = lookup(cards, _codes(tables, "attribute", prefix), prefix, F.col(ref))
    return cards.select(
        "db", "IDS", "EAN", "Nazev", "StavZ", "MinLim", *_warehouse(),
        *[F.col(f"_v{i}_SText").alias(out) for i, (out, _) in enumerate(ATTRIBUTE_ROLES)],
        F.col("VPrViditelnostBI").alias("viditelnost_bi"), "VNakup",
    )


def stock_lots_frame(tables: SourceTables, dbs: Databases = CURRENT_DB) -> DataFrame:
    cards = _cards_with_warehouse(tables, dbs)
    lot_cond = _and(database_predicate(dbs, "db"), (F.col("StavVC") != 0) & F.col("DatExp").isNotNull())
    lots = tables.table("card_lots").where(lot_cond).select(
        F.col("db").alias("l_db"), F.col("RefAg").alias("l_RefAg"), "VCislo", "DatExp", "StavVC", "StavOdlozVC"
    )
    joined = cards.join(lots, (F.col("db") == F.col("l_db")) & (F.col("ID") == F.col("l_RefAg")), "inner")
    return joined.select(
        "db", "IDS", "EAN", "Nazev", *_warehouse(),
        F.col("VCislo").alias("sarze"),
        truncate_to_date("DatExp").alias("datum_expirace"),
        F.col("StavVC").alias("stav_vc"),
        F.col("StavOdlozVC").alias("stav_odloz_vc"),
    )


# --------------------------------------------------------------- registry --

@dataclass(frozen=True)
class ExtractSpec:
    """How one extract is built and published.

    ``build(tables, dbs, as_of, days_back, since)`` returns the rows plus ``db``.
    ``windowed`` extracts take the look-back window; ``mode`` is the default
    publish mode (``incremental`` upserts by ``key``, ``full`` replaces).
    """

    name: str
    build: Callable[..., DataFrame]
    mode: str
    key: str | None
    windowed: bool
    columns: tuple[str, ...] = field(default=())


def _doc_builder(family: DocumentFamily) -> Callable[..., DataFrame]:
    def build(tables, dbs=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK, since=None):
        return document_lines(tables, family, dbs, as_of, days_back, since)

    return build


def _stock_builder(fn: Callable[[SourceTables, Databases], DataFrame]) -> Callable[..., DataFrame]:
    def build(tables, dbs=CURRENT_DB, as_of=None, days_back=None, since=None):
        return fn(tables, dbs)

    return build


EXTRACTS: dict[str, ExtractSpec] = {
    f.name: ExtractSpec(f.name, _doc_builder(f), "incremental", "ID", True, f.columns) for f in DOCUMENT_FAMILIES
}
EXTRACTS.update(
    {
        "stock_levels": ExtractSpec("stock_levels", _stock_builder(stock_levels_frame), "full", None, False,
                                    STOCK_LEVEL_COLUMNS),
        "stock_prices": ExtractSpec("stock_prices", _stock_builder(stock_prices_frame), "full", None, False,
                                    STOCK_PRICE_COLUMNS),
        "stock_attributes": ExtractSpec("stock_attributes", _stock_builder(stock_attributes_frame), "full", None,
                                        False, STOCK_ATTRIBUTE_COLUMNS),
        "stock_lots": ExtractSpec("stock_lots", _stock_builder(stock_lots_frame), "full", None, False,
                                  STOCK_LOT_COLUMNS),
    }
)


def extract(tables: SourceTables, name: str, db: str = CURRENT_DB, as_of: dt.datetime = DEFAULT_AS_OF,
            days_back: int | None = DAYS_BACK) -> DataFrame:
    """Rows of one extract for one database, without the ``db`` column."""
    spec = EXTRACTS[name]
    return spec.build(tables, db, as_of, days_back).drop("db")
