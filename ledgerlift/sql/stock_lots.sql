-- Stock cards of ledger_2026 with each lot that has a non-zero balance and an expiry date.
SELECT c.IDS, c.EAN, c.Nazev, w.IDS AS sklad_zkratka, w.SText AS sklad_nazev,
       l.VCislo AS sarze, CAST(l.DatExp AS DATE) AS datum_expirace,
       l.StavVC AS stav_vc, l.StavOdlozVC AS stav_odloz_vc
FROM stock_cards c
LEFT JOIN (SELECT * FROM code_lists WHERE db = 'ledger_2026' AND list = 'warehouse' AND ID <> 0) w
  ON w.ID = c.RefSklad
JOIN card_lots l ON l.db = c.db AND l.RefAg = c.ID
WHERE c.db = 'ledger_2026' AND l.StavVC <> 0 AND l.DatExp IS NOT NULL
