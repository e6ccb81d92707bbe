-- Invoice type labels; other and missing codes give '(jiné)'.
SELECT db, ID, RelTpFak,
       CASE RelTpFak
         WHEN 1 THEN 'faktura vydaná' WHEN 4 THEN 'zálohová faktura vydaná' WHEN 5 THEN 'pohledávky'
         WHEN 8 THEN 'opravný daňový doklad k faktuře vydané' WHEN 11 THEN 'faktura přijatá'
         WHEN 14 THEN 'zálohová faktura přijatá' WHEN 15 THEN 'závazky'
         WHEN 18 THEN 'opravný daňový doklad k faktuře přijate' ELSE '(jiné)' END AS TypDokladu
FROM fa_heads
