-- In-corpus edges counted per (citing group, cited group).
WITH e AS (
  SELECT DISTINCT message.doi AS citing_doi, r.doi AS cited_doi
  FROM (SELECT message, unnest(message.reference) AS r FROM responses)
  WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> ''
), corpus AS (SELECT DISTINCT message.doi AS doi FROM responses WHERE message.doi IS NOT NULL),
ic AS (SELECT * FROM e WHERE cited_doi IN (SELECT doi FROM corpus)), g AS (
  SELECT DISTINCT message.doi AS doi, message.group_title AS g FROM responses
  WHERE message.doi IS NOT NULL AND message.group_title IS NOT NULL
)
SELECT a.g AS citing_group, b.g AS cited_group, count(*) AS edges
FROM ic JOIN g a ON a.doi = ic.citing_doi JOIN g b ON b.doi = ic.cited_doi
GROUP BY 1, 2
