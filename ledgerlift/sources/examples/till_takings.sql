-- Takings per till and day over the receipts saved in the last :days_back days before :as_of.
-- The tables are those of one accounting database.
SELECT t.IDS AS till, CAST(h.Datum AS DATE) AS day, count(DISTINCT h.ID) AS receipts, sum(r.Kc) AS takings
FROM ph_heads h
LEFT JOIN ph_rows r ON r.RefAg = h.ID
LEFT JOIN code_lists t ON t.list = 'till' AND t.ID = h.RefKasa
WHERE coalesce(h.DatSave, h.DatCreate) >= :as_of - make_dt_interval(:days_back)
GROUP BY t.IDS, CAST(h.Datum AS DATE)
