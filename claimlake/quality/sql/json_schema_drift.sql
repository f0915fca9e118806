WITH lines AS (
    SELECT 'claims_stream' AS feed, raw_json, landed_at, [
        'ClaimID', 'MemberID', 'ProviderID', 'ClaimDate', 'Amount', 'Status', 'ICD10Codes',
        'CPTCodes', 'EventTimestamp'
    ] AS declared_fields
    FROM claims_stream
    UNION ALL
    SELECT 'providers', raw_json, landed_at,
        ['ProviderID', 'Name', 'Specialties', 'Locations', 'IsActive', 'TIN', 'LastVerified']
    FROM providers
),
fields AS (
    SELECT *, unnest(if(json_type(line) = 'OBJECT', json_keys(line), [NULL])) AS field_name
    FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS line FROM lines)
),
kinds AS (SELECT *, lower(json_type(line, '/' || field_name)) AS kind FROM fields)
SELECT feed, field_name,
    CASE
        WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('double', 'bigint', 'ubigint') THEN 'number'
        ELSE coalesce(kind, 'malformed')
    END AS json_type,
    count(*) AS line_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    coalesce(list_contains(declared_fields, field_name), false) AS declared
FROM kinds
GROUP BY ALL
