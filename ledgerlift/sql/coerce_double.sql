-- Account texts that are plain numbers, and unit prices, as doubles.
SELECT 'AUcet' AS part, db, ID,
       CASE WHEN regexp_full_match(AUcet, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(AUcet, E' \t\n\r\f\v') AS DOUBLE) END AS value
FROM move_heads
UNION ALL
SELECT 'KcJedn' AS part, db, ID, CAST(KcJedn AS DOUBLE) AS value FROM ph_rows
