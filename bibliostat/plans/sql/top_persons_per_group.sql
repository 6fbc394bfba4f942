-- Ten people with most distinct DOIs per group.
WITH e AS (SELECT message.group_title AS g, message.doi AS doi, unnest(message.author) AS a
           FROM responses WHERE message.group_title IS NOT NULL),
c AS (
  SELECT g AS group_title, coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, count(DISTINCT coalesce(doi, chr(0) || 'null')) AS works
  FROM e WHERE coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') <> 'unknown' GROUP BY 1, 2
), r AS (
  SELECT group_title, CAST(row_number() OVER (PARTITION BY group_title ORDER BY works DESC, full_name) AS INTEGER) AS rank,
         full_name, works FROM c
)
SELECT * FROM r WHERE rank <= 10
