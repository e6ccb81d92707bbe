SELECT c.db, w.ID AS RefSklad, w.IDS AS sklad_zkratka, w.SText AS sklad_nazev, count(*) AS cards,
       sum(c.StavZ * CAST(c.VNakup AS DOUBLE)) AS stock_value,
       count(*) FILTER (c.StavZ <> 0 AND c.VNakup IS NULL) AS unpriced_cards
FROM stock_cards c
LEFT JOIN code_lists w ON w.list = 'warehouse' AND w.db = c.db AND w.ID = c.RefSklad AND c.RefSklad <> 0
GROUP BY ALL
