-- People counted in the UTC month of their earliest valid instant.
WITH e AS (
  SELECT unnest(message.author) AS a, message.created.date_time AS d FROM responses
), y AS (
  SELECT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name,
    make_timestamp(epoch_us(CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
      THEN try_cast(CASE WHEN length(d) = 10 THEN d || 'T00:00:00Z'
                         WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d
                         ELSE d || 'Z' END AS TIMESTAMPTZ) END)) AS inst
  FROM e
), f AS (SELECT full_name, min(inst) AS inst FROM y WHERE full_name <> 'unknown' AND inst IS NOT NULL GROUP BY 1)
SELECT CAST(year(inst) AS INTEGER) AS created_year, CAST(month(inst) AS INTEGER) AS created_month, count(*) AS new_people
FROM f GROUP BY 1, 2
