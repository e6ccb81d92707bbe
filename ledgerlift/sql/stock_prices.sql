-- Visible stock cards of ledger_2026, once per price row (unpriced cards once).
SELECT c.IDS, c.EAN, c.Nazev, w.IDS AS sklad_zkratka, w.SText AS sklad_nazev,
       pl.IDS AS typ_ceny, p.ProdejC AS prodejni_cena, p.Rabat AS rabat
FROM stock_cards c
LEFT JOIN (SELECT * FROM code_lists WHERE db = 'ledger_2026' AND list = 'warehouse' AND ID <> 0) w
  ON w.ID = c.RefSklad
LEFT JOIN (SELECT * FROM card_prices WHERE db = 'ledger_2026') p ON p.RefAg = c.ID
LEFT JOIN (SELECT * FROM code_lists WHERE db = 'ledger_2026' AND list = 'price_list' AND ID <> 0) pl
  ON pl.ID = p.RefSkCeny
WHERE c.db = 'ledger_2026' AND c.VPrViditelnostBI
