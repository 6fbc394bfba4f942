-- Works and h-index per person from in-corpus citations between different DOIs.
WITH e AS (
  SELECT DISTINCT message.doi AS citing_doi, r.doi AS cited_doi
  FROM (SELECT message, unnest(message.reference) AS r FROM responses)
  WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> ''
), corpus AS (SELECT DISTINCT message.doi AS doi FROM responses WHERE message.doi IS NOT NULL),
ic AS (SELECT * FROM e WHERE cited_doi IN (SELECT doi FROM corpus)), pw AS (
  SELECT DISTINCT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, doi
  FROM (SELECT message.doi AS doi, unnest(message.author) AS a FROM responses WHERE message.doi IS NOT NULL)
), c AS (
  SELECT doi, (SELECT count(*) FROM ic WHERE ic.cited_doi = corpus.doi AND ic.citing_doi IS NOT NULL AND ic.citing_doi <> ic.cited_doi) AS cites
  FROM corpus
), r AS (
  SELECT pw.full_name, c.cites, row_number() OVER (PARTITION BY pw.full_name ORDER BY c.cites DESC) AS rk
  FROM pw JOIN c ON c.doi = pw.doi WHERE pw.full_name <> 'unknown'
)
SELECT full_name, count(*) AS works, CAST(coalesce(max(rk) FILTER (WHERE cites >= rk), 0) AS INTEGER) AS h_index
FROM r GROUP BY full_name
