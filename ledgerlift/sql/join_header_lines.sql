-- Invoice headers with their lines; headers without lines padded with NULLs.
SELECT h.db, h.ID AS HeadID, h.Cislo, r.ID AS LineID, r.Kod, r.Kc
FROM fa_heads h LEFT JOIN fa_rows r ON r.db = h.db AND r.RefAg = h.ID
