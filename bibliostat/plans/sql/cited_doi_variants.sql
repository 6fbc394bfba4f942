-- Usable cited DOIs written in several forms.
WITH c AS (
  SELECT unnest(message.reference).doi AS cited FROM responses
), t AS (
  SELECT cited, count(*) AS n FROM c WHERE cited IS NOT NULL AND trim(cited, ' ') <> '' GROUP BY 1
), f AS (
  SELECT lower(regexp_replace(regexp_replace(cited, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(?i)doi:', '')) AS norm_doi, cited, n FROM t
)
SELECT norm_doi, list_sort(list(cited)) AS variants, sum(n)::BIGINT AS citations
FROM f GROUP BY norm_doi HAVING count(*) >= 2
