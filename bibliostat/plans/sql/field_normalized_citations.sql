WITH records AS (
    SELECT message.doi AS doi, message.group_title AS group_title, message.created.date_time AS created, message.reference AS reference
    FROM responses WHERE message.doi IS NOT NULL
), works AS (SELECT DISTINCT doi FROM records),
cites AS (SELECT DISTINCT doi AS citing, r.doi AS cited FROM (SELECT doi, unnest(reference) AS r FROM records)),
counts AS (
    SELECT w.doi, count(c.citing) AS citations
    FROM works w LEFT JOIN cites c ON c.cited = w.doi AND c.citing <> w.doi AND trim(c.cited, ' ') <> ''
    GROUP BY w.doi
), years AS (
    SELECT doi, year(min(CASE
        WHEN regexp_full_match(created, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
        THEN try_cast(created AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC') AS created_year
    FROM records GROUP BY doi
), placed AS (
    SELECT DISTINCT r.doi, r.group_title, y.created_year, c.citations
    FROM records r JOIN years y USING (doi) JOIN counts c USING (doi)
    WHERE r.group_title <> '' AND y.created_year IS NOT NULL
)
SELECT doi, group_title, created_year::INT AS created_year, citations,
       avg(citations) OVER cohort AS expected,
       CASE WHEN avg(citations) OVER cohort > 0 THEN citations / avg(citations) OVER cohort END AS impact
FROM placed
WINDOW cohort AS (PARTITION BY group_title, created_year)
