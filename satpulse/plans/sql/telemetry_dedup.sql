SELECT DISTINCT satellite_id, timestamp, metrics, status FROM telemetry_raw
