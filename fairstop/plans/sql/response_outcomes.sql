-- The outcome of every poll.
-- uses: parsed_responses
SELECT response_id, route_id, make_timestamp(epoch_us(collected_at)) AS collected_at, outcome,
       coalesce(len(activities), 0)::INTEGER AS activity_count
FROM parsed_responses
