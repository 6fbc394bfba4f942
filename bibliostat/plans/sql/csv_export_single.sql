-- Works per month as read back from a single CSV file.
WITH rec AS (
  SELECT message.doi AS doi, message.created.date_time AS d FROM responses
), parsed AS (
  SELECT doi,
    CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
      THEN try_cast(CASE WHEN length(d) = 10 THEN d || 'T00:00:00Z'
                         WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d
                         ELSE d || 'Z' END AS TIMESTAMPTZ) END AS inst
  FROM rec
), w AS (
  SELECT doi, min(make_timestamp(epoch_us(inst))) AS inst FROM parsed GROUP BY doi
)
SELECT CAST(year(inst) AS INTEGER) AS created_year, CAST(month(inst) AS INTEGER) AS created_month,
       count(*) AS total_articles
FROM w GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
