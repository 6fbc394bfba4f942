-- Pairs of cited DOIs cited together by at least two works.
WITH e AS (
  SELECT DISTINCT message.doi AS citing_doi, r.doi AS cited_doi
  FROM (SELECT message, unnest(message.reference) AS r FROM responses)
  WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> ''
), corpus AS (SELECT DISTINCT message.doi AS doi FROM responses WHERE message.doi IS NOT NULL),
ic AS (SELECT * FROM e WHERE cited_doi IN (SELECT doi FROM corpus)), w AS (SELECT * FROM e WHERE citing_doi IS NOT NULL)
SELECT x.cited_doi AS doi_a, y.cited_doi AS doi_b, count(*) AS works
FROM w x JOIN w y ON x.citing_doi = y.citing_doi AND x.cited_doi < y.cited_doi
GROUP BY 1, 2 HAVING count(*) >= 2
