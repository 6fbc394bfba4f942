-- Distinct usable cited DOIs per record DOI (0 when none).
WITH r AS (
  SELECT message.doi AS doi, message.reference AS refs FROM responses
), c AS (
  SELECT doi, unnest(refs).doi AS cited FROM r
)
SELECT d.doi, coalesce(x.n, 0) AS "references"
FROM (SELECT DISTINCT doi FROM r) d
LEFT JOIN (SELECT doi, count(DISTINCT cited) AS n FROM c
           WHERE cited IS NOT NULL AND trim(cited, ' ') <> '' GROUP BY doi) x
  ON d.doi IS NOT DISTINCT FROM x.doi
