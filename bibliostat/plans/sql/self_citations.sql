-- Per person, distinct edges between two different DOIs they both author.
WITH e AS (
  SELECT DISTINCT message.doi AS citing_doi, r.doi AS cited_doi
  FROM (SELECT message, unnest(message.reference) AS r FROM responses)
  WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> ''
), corpus AS (SELECT DISTINCT message.doi AS doi FROM responses WHERE message.doi IS NOT NULL),
ic AS (SELECT * FROM e WHERE cited_doi IN (SELECT doi FROM corpus)), pw AS (
  SELECT DISTINCT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, doi
  FROM (SELECT message.doi AS doi, unnest(message.author) AS a FROM responses WHERE message.doi IS NOT NULL)
)
SELECT x.full_name, count(*) AS self_citations
FROM ic JOIN pw x ON x.doi = ic.citing_doi JOIN pw y ON y.doi = ic.cited_doi AND y.full_name = x.full_name
WHERE ic.citing_doi IS NOT NULL AND ic.citing_doi <> ic.cited_doi AND x.full_name <> 'unknown'
GROUP BY x.full_name
