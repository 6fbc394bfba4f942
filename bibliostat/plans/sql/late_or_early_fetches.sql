-- Records fetched before creation or more than 365 days after it.
WITH p AS (
  SELECT file_name, message.doi AS doi, fetched_at,
    CASE WHEN regexp_full_match(message.created.date_time, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
      THEN try_cast(CASE WHEN length(message.created.date_time) = 10 THEN message.created.date_time || 'T00:00:00Z'
                         WHEN regexp_matches(message.created.date_time, '(Z|[+-]\d{2}:\d{2})$') THEN message.created.date_time
                         ELSE message.created.date_time || 'Z' END AS TIMESTAMPTZ) END AS created_at
  FROM responses
), l AS (
  SELECT file_name, doi, created_at, fetched_at,
    CAST(epoch_us(fetched_at) - epoch_us(created_at) AS DOUBLE) / 86400000000.0 AS lag_days
  FROM p WHERE created_at IS NOT NULL
)
SELECT file_name, doi, make_timestamp(epoch_us(created_at)) AS created_at,
  make_timestamp(epoch_us(fetched_at)) AS fetched_at, lag_days
FROM l WHERE lag_days < 0 OR lag_days > 365
