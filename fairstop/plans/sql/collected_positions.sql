-- The positions in the responses of active routes.
-- uses: activities, active_routes
SELECT response_id, activity_index, concat_ws(':', epoch_us(collected_at), response_id, activity_index) AS position_id,
       route_id, journey ->> '$.VehicleRef' AS vehicle_id,
       try_cast(journey ->> '$.VehicleLocation.Latitude' AS DOUBLE) AS latitude,
       try_cast(journey ->> '$.VehicleLocation.Longitude' AS DOUBLE) AS longitude,
       journey ->> '$.DirectionRef' AS direction_ref,
       journey ->> '$.MonitoredCall.StopPointRef' AS next_stop_ref,
       try_cast(journey ->> '$.Bearing' AS DOUBLE) AS bearing,
       make_timestamp(epoch_us(collected_at)) AS collected_at
FROM activities SEMI JOIN active_routes USING (route_id)
WHERE reason IS NULL
