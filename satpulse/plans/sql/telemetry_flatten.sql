SELECT satellite_id, timestamp, metrics.altitude_km AS altitude_km, metrics.speed_km_s AS speed_km_s,
       metrics.battery_voltage AS battery_voltage, metrics.temperature_c AS temperature_c,
       metrics.solar_flux AS solar_flux, status
FROM telemetry_raw
