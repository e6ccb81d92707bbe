-- Stock levels in the target schema: every column text.
SELECT IDS, EAN, Nazev, CAST(StavZ AS VARCHAR) AS StavZ, CAST(MinLim AS VARCHAR) AS MinLim,
       sklad_zkratka, sklad_nazev
FROM {{stock_levels}}
