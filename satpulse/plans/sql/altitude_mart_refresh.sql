SELECT satellite_id, avg(metrics.altitude_km) AS mean_altitude, max(metrics.altitude_km) AS max_altitude,
       min(metrics.altitude_km) AS min_altitude, count(*) AS records
FROM telemetry_raw GROUP BY satellite_id
