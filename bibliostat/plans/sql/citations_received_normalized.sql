-- Distinct citing DOIs per normalised cited DOI (trimmed, doi: removed, lower-cased).
WITH e AS (
  SELECT DISTINCT message.doi AS citing_doi, r.doi AS cited_doi
  FROM (SELECT message, unnest(message.reference) AS r FROM responses)
  WHERE r.doi IS NOT NULL AND trim(r.doi, ' ') <> ''
), corpus AS (SELECT DISTINCT message.doi AS doi FROM responses WHERE message.doi IS NOT NULL),
ic AS (SELECT * FROM e WHERE cited_doi IN (SELECT doi FROM corpus)), n AS (
  SELECT DISTINCT citing_doi,
    lower(regexp_replace(regexp_replace(cited_doi, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(?i)doi:', '')) AS cited_doi
  FROM e
)
SELECT cited_doi, count(*) AS citing_works FROM n GROUP BY cited_doi
