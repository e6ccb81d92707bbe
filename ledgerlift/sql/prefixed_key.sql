-- Invoice line keys: 'FA-' plus the line id, or the bare prefix for headers without lines.
SELECT h.db, h.ID AS HeadID, r.ID AS LineID, 'FA-' || COALESCE(CAST(r.ID AS VARCHAR), '') AS ID
FROM fa_heads h LEFT JOIN fa_rows r ON r.db = h.db AND r.RefAg = h.ID
