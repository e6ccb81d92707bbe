-- Cost centre of each till sale line, by the line's reference or else the header's.
WITH x AS (
  SELECT r.db, r.ID AS LineID, COALESCE(NULLIF(r.RefStr, 0), NULLIF(h.RefStr, 0)) AS RefStr
  FROM ph_rows r JOIN ph_heads h ON h.db = r.db AND h.ID = r.RefAg
)
SELECT x.db, x.LineID, x.RefStr, c.IDS AS KodStredisko, c.SText AS Stredisko
FROM x LEFT JOIN (SELECT * FROM code_lists WHERE list = 'centre') c ON c.db = x.db AND c.ID = x.RefStr
