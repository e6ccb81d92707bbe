SELECT t.IDS AS till, CAST(h.Datum AS DATE) AS day, count(DISTINCT h.ID) AS receipts, sum(r.Kc) AS takings
FROM (SELECT * FROM ph_heads WHERE db = 'ledger_2026') h
LEFT JOIN (SELECT * FROM ph_rows WHERE db = 'ledger_2026') r ON r.RefAg = h.ID
LEFT JOIN code_lists t ON t.db = 'ledger_2026' AND t.list = 'till' AND t.ID = h.RefKasa
WHERE coalesce(h.DatSave, h.DatCreate) >= TIMESTAMP '2026-12-24 00:00:00'
GROUP BY ALL
