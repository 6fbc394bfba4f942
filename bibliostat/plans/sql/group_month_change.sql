-- Works per group and month with the previous present month's works and the change.
WITH rec AS (
  SELECT message.group_title AS g, message.doi AS doi, message.created.date_time AS d FROM responses
), parsed AS (
  SELECT g, doi,
    CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
      THEN try_cast(CASE WHEN length(d) = 10 THEN d || 'T00:00:00Z'
                         WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d
                         ELSE d || 'Z' END AS TIMESTAMPTZ) END AS inst
  FROM rec
), p AS (
  SELECT g, doi, min(make_timestamp(epoch_us(inst))) AS inst FROM parsed GROUP BY g, doi
), gm AS (
  SELECT g AS group_title, CAST(year(inst) AS INTEGER) AS created_year,
         CAST(month(inst) AS INTEGER) AS created_month, count(*) AS works
  FROM p WHERE g IS NOT NULL AND inst IS NOT NULL GROUP BY 1, 2, 3
)
SELECT group_title, created_year, created_month, works,
  lag(works) OVER (PARTITION BY group_title ORDER BY created_year, created_month) AS previous,
  works - lag(works) OVER (PARTITION BY group_title ORDER BY created_year, created_month) AS change
FROM gm
