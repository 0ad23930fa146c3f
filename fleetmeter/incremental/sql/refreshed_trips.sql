-- The raw trips and the accepted export lines, with the last update of each key merged into both.
WITH taxi_trips AS (
    FROM taxi_trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, file_name, accepted) FROM ${parsed_trip_lines} WHERE accepted
)
FROM ${updated_trips}
