-- One row per directory line, specialty and location, with the rules that it breaks.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS entry FROM providers
),
per_specialty AS (
    SELECT *, unnest(coalesce(
        nullif(range(json_array_length(entry, '$.Specialties')::INT), []), [NULL]
    ))::INT AS specialty_pos
    FROM parsed
),
per_location AS (
    SELECT *, unnest(coalesce(
        nullif(range(json_array_length(entry, '$.Locations')::INT), []), [NULL]
    ))::INT AS location_pos
    FROM per_specialty
),
typed AS (
    SELECT entry ->> 'ProviderID' AS provider_id,
        entry ->> 'Name' AS name,
        entry ->> ('/Specialties/' || specialty_pos) AS specialty,
        entry ->> ('/Locations/' || location_pos || '/Address') AS address,
        entry ->> ('/Locations/' || location_pos || '/City') AS city,
        entry ->> ('/Locations/' || location_pos || '/State') AS state,
        CASE WHEN json_type(entry, '$.IsActive') = 'BOOLEAN'
            THEN (entry ->> 'IsActive') = 'true'
        END AS is_active,
        entry ->> 'TIN' AS tin,
        try_cast(regexp_extract(entry ->> 'LastVerified', '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
            AS last_verified,
        source_file, landed_at, specialty_pos, location_pos, raw_json
    FROM per_location
)
SELECT *, [error FOR error IN [
    CASE WHEN provider_id IS NULL THEN 'MISSING_PROVIDERID' END,
    CASE WHEN name IS NULL THEN 'MISSING_NAME' END,
    CASE WHEN NOT regexp_full_match(tin, '[0-9]{9}') THEN 'INVALID_TIN' END,
    CASE WHEN specialty IS NULL THEN 'MISSING_SPECIALTY' END,
    CASE WHEN address IS NULL OR city IS NULL OR state IS NULL THEN 'INCOMPLETE_LOCATION' END
] IF error IS NOT NULL] AS errors
FROM typed
