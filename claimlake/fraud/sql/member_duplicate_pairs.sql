-- `levenshtein` counts bytes here, so each pair's characters are first mapped to single bytes.
WITH named AS (
    SELECT member_id, dob, email, string_split(lower(name), '') AS letters
    FROM current_members
    WHERE name != ''
)
SELECT a.member_id AS member_id_a, b.member_id AS member_id_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')
    )::INT AS name_distance,
    coalesce(a.email = b.email, false) AS same_email
FROM named a
JOIN named b ON a.dob = b.dob AND a.member_id < b.member_id,
LATERAL (SELECT list_sort(list_distinct(a.letters || b.letters)) AS alphabet)
WHERE name_distance <= 2
