-- Stock attributes in the target schema: every column text.
SELECT IDS, EAN, Nazev, CAST(StavZ AS VARCHAR) AS StavZ, CAST(MinLim AS VARCHAR) AS MinLim,
       sklad_zkratka, sklad_nazev, typ, znacka, kategorie, druh, velikost_baleni,
       CASE WHEN viditelnost_bi THEN 'True' WHEN NOT viditelnost_bi THEN 'False' END AS viditelnost_bi,
       CAST(VNakup AS VARCHAR) AS VNakup
FROM {{stock_attributes}}
