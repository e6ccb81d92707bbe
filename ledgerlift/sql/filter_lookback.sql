-- Stock movement headers saved, or else created, within 7 days before 2026-12-31 00:00.
SELECT * FROM move_heads
WHERE COALESCE(DatSave, DatCreate) >= TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 7 DAY
