-- Every listed bus, with the reason why it is no position, if there is one.
-- uses: parsed_responses
SELECT *, CASE WHEN coalesce(json_type(journey), 'NULL') = 'NULL' THEN 'no_journey'
               WHEN coalesce(json_type(journey, '$.VehicleLocation'), 'NULL') = 'NULL' THEN 'no_location'
               WHEN NOT list_contains(json_keys(journey), 'VehicleRef') THEN 'no_vehicle' END AS reason
FROM (
    SELECT response_id, route_id, collected_at, (generate_subscripts(activities, 1) - 1)::INTEGER AS activity_index,
           json_extract(unnest(activities), '$.MonitoredVehicleJourney') AS journey
    FROM parsed_responses
)
