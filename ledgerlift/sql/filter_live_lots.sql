-- Lots with a non-zero balance and an expiry date.
SELECT * FROM card_lots WHERE StavVC <> 0 AND DatExp IS NOT NULL
