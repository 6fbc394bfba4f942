-- Distinct citing DOIs (null as one) per usable cited DOI text.
WITH e AS (
  SELECT DISTINCT message.doi AS citing_doi, r.doi AS cited_doi
  FROM (SELECT message, unnest(message.reference) AS r FROM responses)
  WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> ''
), corpus AS (SELECT DISTINCT message.doi AS doi FROM responses WHERE message.doi IS NOT NULL),
ic AS (SELECT * FROM e WHERE cited_doi IN (SELECT doi FROM corpus))
SELECT cited_doi, count(*) AS citing_works FROM e GROUP BY cited_doi
