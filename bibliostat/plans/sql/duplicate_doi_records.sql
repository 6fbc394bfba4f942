-- DOIs with several records and how their versions differ.
WITH r AS (SELECT * FROM responses WHERE message.doi IS NOT NULL)
SELECT message.doi AS doi, count(*) AS records,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.message.doi = r.message.doi)) AS distinct_rows,
  count(DISTINCT message.created.date_time) AS distinct_dates,
  count(DISTINCT message.group_title) AS distinct_groups
FROM r GROUP BY message.doi HAVING count(*) >= 2
