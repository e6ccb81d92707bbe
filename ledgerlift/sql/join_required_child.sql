-- Till sale headers with their coded lines only.
SELECT h.db, h.ID AS HeadID, h.Cislo, r.ID AS LineID, r.Kod
FROM ph_heads h JOIN ph_rows r ON r.db = h.db AND r.RefAg = h.ID
WHERE r.Kod IS NOT NULL
