WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
)
SELECT satellite_id, min(ts) AS pass_start, max(ts) AS pass_end, count(*) AS samples, count(DISTINCT ts) AS distinct_times
FROM (SELECT *, sum(new_pass) OVER (PARTITION BY satellite_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS pass_no
      FROM (SELECT satellite_id, ts,
                   CASE WHEN lag(ts) OVER (PARTITION BY satellite_id ORDER BY ts) IS NULL
                          OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY satellite_id ORDER BY ts)) > 300000000
                        THEN 1 ELSE 0 END AS new_pass
            FROM canonical WHERE ts IS NOT NULL AND satellite_id IS NOT NULL))
GROUP BY satellite_id, pass_no
