-- Invoice to partner to country, defaulting the country code to CZ.
SELECT h.db, h.ID, h.RefAD, p.RefZeme, COALESCE(z.IDS, 'CZ') AS KodZeme
FROM fa_heads h
LEFT JOIN partners p ON p.db = h.db AND p.ID = h.RefAD
LEFT JOIN (SELECT * FROM code_lists WHERE list = 'country' AND ID <> 0) z ON z.db = h.db AND z.ID = p.RefZeme
