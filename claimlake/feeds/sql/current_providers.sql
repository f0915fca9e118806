SELECT provider_id, name, specialty, address, city, state, is_active, tin, last_verified, source_file
FROM checked_providers p
WHERE len(errors) = 0
QUALIFY row_number() OVER (
    PARTITION BY provider_id
    ORDER BY last_verified DESC NULLS LAST, landed_at DESC, specialty_pos, location_pos, p
) = 1
