-- Invoice headers of ledger_2026 without the database column.
SELECT * EXCLUDE (db) FROM fa_heads WHERE db = 'ledger_2026'
