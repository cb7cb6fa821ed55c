WITH placed AS (SELECT *, floor(id / 1000) AS neighborhood FROM car_telemetry),
medians AS (SELECT neighborhood, floor(median(floor(epoch(timestamp)))) AS second FROM placed GROUP BY ALL)
SELECT id, vehicle_id, timestamp, to_timestamp(second) AS stored_around, (epoch(timestamp) - second) / 86400 AS days_off
FROM placed JOIN medians USING (neighborhood)
WHERE abs(days_off) > 30
