-- Parsed creation instant and its UTC year and month for every record.
WITH rec AS (
  SELECT message.doi AS doi, message.created.date_time AS d FROM responses
), parsed AS (
  SELECT doi, d,
    make_timestamp(epoch_us(
    CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
      THEN try_cast(CASE WHEN length(d) = 10 THEN d || 'T00:00:00Z'
                         WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d
                         ELSE d || 'Z' END AS TIMESTAMPTZ) END)) AS inst
  FROM rec
)
SELECT doi, d AS createdDate, inst AS created_at,
       CAST(year(inst) AS INTEGER) AS created_year, CAST(month(inst) AS INTEGER) AS created_month
FROM parsed
