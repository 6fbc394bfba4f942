-- Group titles that differ only in case or surrounding white space.
WITH t AS (
  SELECT message.group_title AS g, count(*) AS n FROM responses WHERE message.group_title IS NOT NULL GROUP BY 1
), f AS (
  SELECT lower(regexp_replace(g, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_title, g, n FROM t
)
SELECT norm_title, list_sort(list(g)) AS variants, sum(n)::BIGINT AS records
FROM f WHERE norm_title <> '' GROUP BY norm_title HAVING count(*) >= 2
