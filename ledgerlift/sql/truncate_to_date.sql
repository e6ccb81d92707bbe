-- Lot expiry dates without the time of day.
SELECT RefAg, db, VCislo, DatExp, CAST(DatExp AS DATE) AS datum_expirace FROM card_lots
