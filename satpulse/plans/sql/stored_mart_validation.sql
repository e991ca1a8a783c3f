WITH speed AS (
    SELECT *, count(*) OVER (PARTITION BY satellite_id, "interval") AS copies,
           try_strptime(substr("interval", 1, 19), '%Y-%m-%d %H:%M:%S') AS s,
           try_strptime(substr("interval", 21, 19), '%Y-%m-%d %H:%M:%S') AS e
    FROM speed_quarter_hourly
),
speed_flags AS (
    SELECT 'speed' AS mart, satellite_id, "interval" AS bucket, 'bad_label' AS reason FROM speed
    WHERE NOT coalesce(regexp_full_match("interval", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d:\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                       AND s IS NOT NULL AND e IS NOT NULL AND e - s = INTERVAL 15 MINUTE
                       AND epoch_us(s) % 900000000 = 0, false)
    UNION ALL
    SELECT 'speed', satellite_id, "interval", 'bad_order' FROM speed
    WHERE min_speed IS NOT NULL AND avg_speed IS NOT NULL AND max_speed IS NOT NULL
      AND NOT (min_speed <= avg_speed AND avg_speed <= max_speed)
    UNION ALL
    SELECT 'speed', satellite_id, "interval", 'partial_null' FROM speed
    WHERE (min_speed IS NULL OR avg_speed IS NULL OR max_speed IS NULL)
      AND NOT (min_speed IS NULL AND avg_speed IS NULL AND max_speed IS NULL)
    UNION ALL
    SELECT 'speed', satellite_id, "interval", 'key_repeat' FROM speed WHERE copies > 1
),
temperature AS (
    SELECT *, count(*) OVER (PARTITION BY satellite_id, interval_60_min) AS copies,
           temperature_c - lag(temperature_c) OVER (PARTITION BY satellite_id ORDER BY interval_60_min) AS d
    FROM temperature_hourly
),
temperature_flags AS (
    SELECT 'temperature' AS mart, satellite_id, strftime(interval_60_min AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS bucket,
           'off_hour' AS reason FROM temperature
    WHERE epoch_us(interval_60_min) % 3600000000 <> 0
    UNION ALL
    SELECT 'temperature', satellite_id, strftime(interval_60_min AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'bad_grad' FROM temperature
    WHERE grad IS DISTINCT FROM CASE WHEN isnan(d) THEN d ELSE CAST(round(CAST(CAST(d AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE) END
    UNION ALL
    SELECT 'temperature', satellite_id, strftime(interval_60_min AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'key_repeat'
    FROM temperature WHERE copies > 1
)
SELECT DISTINCT * FROM (SELECT * FROM speed_flags UNION ALL SELECT * FROM temperature_flags)
