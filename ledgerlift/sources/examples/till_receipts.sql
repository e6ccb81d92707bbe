-- One row per till receipt with its number of lines (Pocet) and total (Kc), to be published by ID.
WITH totals AS (SELECT RefAg, count(*) AS n, sum(Kc) AS total FROM ph_rows GROUP BY RefAg)
SELECT h.ID, h.Cislo AS CisloDokladu, CAST(h.Datum AS DATE) AS Datum, t.IDS AS KodKasa,
       coalesce(s.n, 0) AS Pocet, s.total AS Kc
FROM ph_heads h
LEFT JOIN totals s ON s.RefAg = h.ID
LEFT JOIN code_lists t ON t.list = 'till' AND t.ID = h.RefKasa
WHERE coalesce(h.DatSave, h.DatCreate) >= :as_of - make_dt_interval(:days_back)
