WITH entries AS (
    SELECT doi, coalesce(nullif(trim(concat(a.given, a.family), ' '), ''), 'unknown') AS key,
           CASE WHEN trim(a.orcid, ' ') <> '' THEN a.orcid END AS orcid
    FROM (SELECT message.doi AS doi, unnest(message.author) AS a FROM responses)
), known AS (
    SELECT key, min(orcid) AS orcid FROM entries WHERE orcid IS NOT NULL AND key <> 'unknown'
    GROUP BY key HAVING count(DISTINCT orcid) = 1
), people AS (
    SELECT DISTINCT coalesce(e.orcid, k.orcid, e.key) AS person, coalesce(e.orcid, k.orcid) IS NOT NULL AS by_orcid, e.doi
    FROM entries e LEFT JOIN known k USING (key)
    WHERE e.doi IS NOT NULL AND (e.orcid IS NOT NULL OR e.key <> 'unknown')
), cites AS (
    SELECT DISTINCT doi AS citing, r.doi AS cited
    FROM (SELECT message.doi AS doi, unnest(message.reference) AS r FROM responses WHERE message.doi IS NOT NULL)
), ranked AS (
    SELECT person, by_orcid, citations, row_number() OVER (PARTITION BY person, by_orcid ORDER BY citations DESC) AS place
    FROM (
        SELECT p.person, p.by_orcid, p.doi, count(c.citing) AS citations
        FROM people p LEFT JOIN cites c ON c.cited = p.doi AND c.citing <> p.doi AND trim(c.cited, ' ') <> ''
        GROUP BY ALL
    )
)
SELECT person, by_orcid, count(*) AS works, count(*) FILTER (citations >= place)::INT AS h_index
FROM ranked GROUP BY person, by_orcid
