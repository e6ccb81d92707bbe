SELECT CAST(h.ID AS VARCHAR) AS ID, h.Cislo AS CisloDokladu, CAST(CAST(h.Datum AS DATE) AS TIMESTAMP) AS Datum,
       t.IDS AS KodKasa, CAST(count(r.RefAg) AS DOUBLE) AS Pocet, CAST(sum(r.Kc) AS DOUBLE) AS Kc
FROM (SELECT * FROM ph_heads WHERE db = 'ledger_2026') h
LEFT JOIN (SELECT * FROM ph_rows WHERE db = 'ledger_2026') r ON r.RefAg = h.ID
LEFT JOIN code_lists t ON t.db = 'ledger_2026' AND t.list = 'till' AND t.ID = h.RefKasa
WHERE coalesce(h.DatSave, h.DatCreate) >= TIMESTAMP '2026-12-01 00:00:00'
GROUP BY h.ID, h.Cislo, h.Datum, t.IDS
