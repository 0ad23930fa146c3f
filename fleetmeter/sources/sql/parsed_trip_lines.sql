WITH split AS (
    SELECT line_id, file_name,
        regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),){23}') AS well_formed,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
    FROM trip_csv_lines
    WHERE line <> '' AND line NOT LIKE 'unique_key,taxi_id,%,dropoff_location'
), judged AS (
    SELECT *, well_formed AND list_bool_and(list_transform(fields, lambda field, place: CASE
        WHEN field IS NULL OR place IN (1, 2, 16, 17, 20, 23) THEN true
        WHEN place IN (3, 4) THEN try_cast(field AS TIMESTAMP_S)::VARCHAR IS NOT DISTINCT FROM field
        WHEN place IN (5, 7, 8, 9, 10) THEN regexp_full_match(field, '-?\d+')
        ELSE regexp_full_match(field, '-?(\d+\.?\d*|\.\d+)')
    END)) AS accepted, CASE WHEN accepted THEN fields END AS f
    FROM split
)
SELECT line_id, file_name, accepted, f[1] AS unique_key, f[2] AS taxi_id,
    f[3]::TIMESTAMP AS trip_start_timestamp, f[4]::TIMESTAMP AS trip_end_timestamp,
    f[5]::BIGINT AS trip_seconds, f[6]::DOUBLE AS trip_miles,
    f[7]::BIGINT AS pickup_census_tract, f[8]::BIGINT AS dropoff_census_tract,
    f[9]::BIGINT AS pickup_community_area, f[10]::BIGINT AS dropoff_community_area,
    f[11]::DOUBLE AS fare, f[12]::DOUBLE AS tips, f[13]::DOUBLE AS tolls, f[14]::DOUBLE AS extras,
    f[15]::DOUBLE AS trip_total, f[16] AS payment_type, f[17] AS company,
    f[18]::DOUBLE AS pickup_latitude, f[19]::DOUBLE AS pickup_longitude, f[20] AS pickup_location,
    f[21]::DOUBLE AS dropoff_latitude, f[22]::DOUBLE AS dropoff_longitude, f[23] AS dropoff_location
FROM judged
