-- Non-null creation date texts that do not parse.
WITH d AS (SELECT message.created.date_time AS d FROM responses WHERE message.created.date_time IS NOT NULL),
p AS (
  SELECT d, CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
      THEN try_cast(CASE WHEN length(d) = 10 THEN d || 'T00:00:00Z'
                         WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d
                         ELSE d || 'Z' END AS TIMESTAMPTZ) END AS inst
  FROM d
)
SELECT d AS created_text, count(*) AS records FROM p WHERE inst IS NULL GROUP BY d
