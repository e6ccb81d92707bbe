-- Every stock card of ledger_2026 with warehouse and five attribute labels.
WITH a AS (SELECT ID, SText FROM code_lists WHERE db = 'ledger_2026' AND list = 'attribute' AND ID <> 0)
SELECT c.IDS, c.EAN, c.Nazev, c.StavZ, c.MinLim, w.IDS AS sklad_zkratka, w.SText AS sklad_nazev,
       a1.SText AS typ, a2.SText AS znacka, a3.SText AS kategorie, a4.SText AS druh,
       a5.SText AS velikost_baleni, c.VPrViditelnostBI AS viditelnost_bi, c.VNakup
FROM stock_cards c
LEFT JOIN (SELECT * FROM code_lists WHERE db = 'ledger_2026' AND list = 'warehouse' AND ID <> 0) w
  ON w.ID = c.RefSklad
LEFT JOIN a a1 ON a1.ID = c.RefVPrZasTyp
LEFT JOIN a a2 ON a2.ID = c.RefVPrZasZnacka
LEFT JOIN a a3 ON a3.ID = c.RefVPrZasKategor
LEFT JOIN a a4 ON a4.ID = c.RefVPrZasDruh
LEFT JOIN a a5 ON a5.ID = c.RefVPrDistBal
WHERE c.db = 'ledger_2026'
