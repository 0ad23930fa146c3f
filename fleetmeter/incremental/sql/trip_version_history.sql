WITH messages AS (
    SELECT DISTINCT trim(unique_key, ${white_space}) AS unique_key, update_id, received_at,
        CASE WHEN is_deleted THEN 'withdrawn' WHEN is_accepted THEN 'replaced' ELSE 'voided' END AS effect
    FROM ${judged_messages}
), versions AS (
    FROM ${stage_trips}
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (company, received_at, is_deleted), received_at AS valid_from
    FROM (WITH taxi_trips AS (FROM trip_updates WHERE NOT is_deleted) FROM ${cleaned_trips})
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS version_no FROM versions
)
SELECT DISTINCT ON (version_no) own.* EXCLUDE (version_no), later.received_at AS valid_to, later.effect AS ended_by
FROM numbered own LEFT JOIN messages later ON own.unique_key = later.unique_key
    AND (own.update_id IS NULL OR (later.received_at, later.update_id) > (own.valid_from, own.update_id))
ORDER BY version_no, later.received_at, later.update_id
