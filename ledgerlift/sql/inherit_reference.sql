-- Invoice lines' activity: the line's reference unless NULL or 0, else the header's.
SELECT r.db, r.ID AS LineID, COALESCE(NULLIF(r.RefCin, 0), NULLIF(h.RefCin, 0)) AS RefCin
FROM fa_rows r JOIN fa_heads h ON h.db = r.db AND h.ID = r.RefAg
