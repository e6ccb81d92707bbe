-- One lot per lot number in ledger_2026: largest balance first, then the other columns ascending.
SELECT * FROM card_lots WHERE db = 'ledger_2026'
QUALIFY row_number() OVER (
  PARTITION BY VCislo
  ORDER BY StavVC DESC NULLS LAST, RefAg NULLS LAST, db NULLS LAST, DatExp NULLS LAST, StavOdlozVC NULLS LAST
) = 1
