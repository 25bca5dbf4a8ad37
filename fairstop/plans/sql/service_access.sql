-- Access per stop and type of service.
-- uses: proximity_scores, scaled_access
SELECT stop_id, service_type, access_value, composite_score FROM scaled_access JOIN proximity_scores USING (stop_id)
