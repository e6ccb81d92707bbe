-- Stock movement lines' account: the line's, or else the header's.
SELECT r.db, r.ID AS LineID, COALESCE(r.AUcet, h.AUcet) AS AUcet
FROM move_rows r JOIN move_heads h ON h.db = r.db AND h.ID = r.RefAg
