-- Personal keys equal up to NFC form, white space and case.
WITH e AS (SELECT unnest(message.author) AS a FROM responses),
k AS (
  SELECT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS key FROM e
), t AS (SELECT key, count(*) AS n FROM k WHERE key <> 'unknown' GROUP BY key),
f AS (SELECT lower(regexp_replace(nfc_normalize(key), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')) AS norm_name, key, n FROM t)
SELECT norm_name, list_sort(list(key)) AS variants, sum(n)::BIGINT AS authorships
FROM f GROUP BY norm_name HAVING count(*) >= 2
