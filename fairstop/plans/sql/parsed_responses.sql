-- Each response with its outcome and the buses of its first delivery.
SELECT * EXCLUDE (document),
       CASE WHEN status IS NULL OR status >= 400 THEN 'failed'
            WHEN document IS NULL THEN 'malformed'
            WHEN len(activities) > 0 THEN 'ok'
            ELSE 'empty' END AS outcome
FROM (
    SELECT *, json_extract(document, '$.Siri.ServiceDelivery.VehicleMonitoringDelivery[0].VehicleActivity[*]') AS activities
    FROM (SELECT * EXCLUDE (body), CASE WHEN status < 400 AND json_valid(body) THEN body END AS document
          FROM vehicle_responses)
)
