-- Till code and label of each till sale header.
SELECT h.db, h.ID, h.RefKasa, k.IDS AS KodKasa, k.SText AS Kasa
FROM ph_heads h
LEFT JOIN (SELECT * FROM code_lists WHERE list = 'till' AND ID <> 0) k ON k.db = h.db AND k.ID = h.RefKasa
