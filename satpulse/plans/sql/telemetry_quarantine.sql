WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
)
SELECT satellite_id, timestamp, metrics, status,
       CASE WHEN satellite_id IS NULL OR regexp_replace(satellite_id, '\s', '', 'g') = '' THEN 'missing_satellite'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN metrics IS NULL THEN 'missing_metrics' END AS reason
FROM canonical WHERE reason IS NOT NULL
