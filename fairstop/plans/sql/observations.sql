-- The position history with UTC clock times, slots and timetable stop ids.
SELECT * REPLACE (make_timestamp(epoch_us(collected_at)) AS collected_at),
       time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(collected_at))) AS slot,
       regexp_replace(next_stop_ref, '^MTA_', '') AS stop_id,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0) AS has_fix
FROM vehicle_positions
