-- First and last UTC year of a person's records and their author-element count.
WITH e AS (
  SELECT unnest(message.author) AS a, message.created.date_time AS d FROM responses
), y AS (
  SELECT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name,
    year(make_timestamp(epoch_us(CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
      THEN try_cast(CASE WHEN length(d) = 10 THEN d || 'T00:00:00Z'
                         WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d
                         ELSE d || 'Z' END AS TIMESTAMPTZ) END))) AS yr
  FROM e
)
SELECT full_name, CAST(min(yr) AS INTEGER) AS first_year, CAST(max(yr) AS INTEGER) AS last_year, count(*) AS records
FROM y WHERE full_name <> 'unknown' GROUP BY full_name
