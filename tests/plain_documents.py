"""What the document extracts and their targets hold, worked out with dictionaries instead of joins."""

import datetime as dt
from decimal import Decimal

LABELS = {
    1: "faktura vydaná", 4: "zálohová faktura vydaná", 5: "pohledávky", 8: "opravný daňový doklad k faktuře vydané",
    11: "faktura přijatá", 14: "zálohová faktura přijatá", 15: "závazky", 18: "opravný daňový doklad k faktuře přijate",
}
# Extract, header and line table, key prefix, name of the document family, direction.
FAMILIES = {
    "invoice_lines": ("fa_heads", "fa_rows", "FA-", "faktury", None),
    "till_sale_lines": ("ph_heads", "ph_rows", "PH-", "prodejky", None),
    "goods_receipt_lines": ("move_heads", "move_rows", "SKPP-", "příjemky", "in"),
    "goods_issue_lines": ("move_heads", "move_rows", "SKPV-", "výdejky", "out"),
}
AS_OF = dt.datetime(2026, 12, 31)


class Ledger:
    """The source tables as Python rows."""

    def __init__(self, spark, folder):
        names = ("fa_heads", "fa_rows", "ph_heads", "ph_rows", "move_heads", "move_rows", "partners", "code_lists")
        self.tables = {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in names}

    def documents(self, name, db="ledger_2026", days=7, as_of=AS_OF):
        """The extract's rows as dictionaries; ``days=None`` takes documents of any age."""
        heads, lines, prefix, family, direction = FAMILIES[name]
        mine = lambda table: [r for r in self.tables[table] if r.db == db]
        codes = {(r.list, r.ID): (r.IDS, r.SText) for r in mine("code_lists") if r.ID}
        code = lambda kind, ref: codes.get((kind, ref), (None, None))
        partners = {r.ID: r for r in mine("partners")}
        by_head = {}
        for line in mine(lines):
            if name == "invoice_lines" or line.Kod is not None:
                by_head.setdefault(line.RefAg, []).append(line)
        out = []
        for h in mine(heads):
            saved = h.DatSave if h.DatSave is not None else h.DatCreate
            if direction and h.Direction != direction or days is not None and (saved is None or saved < as_of - dt.timedelta(days)):
                continue
            partner = partners.get(h.RefAD)
            country = partner and partner.RefZeme
            for line in by_head.get(h.ID, [None] if name == "invoice_lines" else []):
                own = lambda c: None if line is None else line[c]
                activity, centre = (own(c) or h[c] or None for c in ("RefCin", "RefStr"))
                row = {
                    "ID": prefix + str(own("ID") or ""), "Agenda": family, "CisloDokladu": h.Cislo, "Datum": h.Datum.date(),
                    "RefCin": activity, "RefStr": centre, "RelStorn": h.RelStorn, "RefAD": h.RefAD, "RefZeme": country,
                    "KodZeme": code("country", country)[0] or "CZ",
                    "Firma": None if partner is None or partner.DIC is None else partner.Firma if partner.Firma is not None else partner.Firma2,
                    **{c: own(c) for c in ("Kod", "SText", "VCislo", "Mnozstvi", "KcJedn", "Sleva", "Kc")},
                }
                row["KodCinnost"], row["Cinnost"] = code("activity", activity)
                row["KodStredisko"], row["Stredisko"] = code("centre", centre)
                if name != "till_sale_lines":
                    row["Prenes"] = own("Prenes")
                if name == "invoice_lines":
                    row["TypDokladu"] = LABELS.get(h.RelTpFak, "(jiné)")
                elif name == "till_sale_lines":
                    row |= {"Pozn": h.Pozn, "Pozn2": h.Pozn2, "Firma_1": h.Firma, "Jmeno": h.Jmeno, "HlavickaSText": h.SText}
                    row["TypUhrady"], (row["KodKasa"], row["Kasa"]) = code("payment", h.RelForUh)[0], code("till", h.RefKasa)
                else:
                    row["RefSklad"], row["AUcet"] = h.RefSklad, h.AUcet if line.AUcet is None else line.AUcet
                    row["KodSklad"], row["Sklad"] = code("warehouse", h.RefSklad)
                out.append(row)
        return out


def conformed(row):
    """A row in the types of the targets: times, numbers, and text for everything else."""
    def value(name, v):
        if v is None or v != v:
            return None
        if name == "Datum":
            return dt.datetime(v.year, v.month, v.day)
        if name in ("Mnozstvi", "KcJedn", "Kc"):
            return float(v)
        return f"{v:f}" if isinstance(v, Decimal) else str(v)

    return {name: value(name, v) for name, v in row.items()}


def first_of_each_key(rows, columns):
    """One conformed row per ID, the first by the other columns in their order, missing values last."""
    best = {}
    for row in map(conformed, rows):
        order = [(row[c] is None, row[c]) for c in columns]
        if row["ID"] not in best or order < best[row["ID"]][0]:
            best[row["ID"]] = order, row
    return {key: row for key, (_, row) in best.items()}
