-- Reference elements, those with a usable DOI, and the share, per prefix.
WITH r AS (
  SELECT message.prefix AS prefix, unnest(message.reference) AS ref FROM responses
)
SELECT prefix, count(*) AS "references",
       count(*) FILTER (WHERE ref.doi IS NOT NULL AND trim(ref.doi, ' ') <> '') AS with_doi,
       CAST(count(*) FILTER (WHERE ref.doi IS NOT NULL AND trim(ref.doi, ' ') <> '') AS DOUBLE) / count(*) AS share
FROM r GROUP BY prefix
