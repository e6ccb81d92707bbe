-- Every stock card of ledger_2026 with its warehouse code and name.
SELECT c.IDS, c.EAN, c.Nazev, c.StavZ, c.MinLim, w.IDS AS sklad_zkratka, w.SText AS sklad_nazev
FROM stock_cards c
LEFT JOIN (SELECT * FROM code_lists WHERE db = 'ledger_2026' AND list = 'warehouse' AND ID <> 0) w
  ON w.ID = c.RefSklad
WHERE c.db = 'ledger_2026'
