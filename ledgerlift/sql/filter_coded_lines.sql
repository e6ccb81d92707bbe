-- Till sale lines with an item code (empty codes kept).
SELECT * FROM ph_rows WHERE Kod IS NOT NULL
