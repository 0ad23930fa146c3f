WITH cells AS (
    SELECT *, trim(cell, ${white_space}) AS trimmed
    FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_trips) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
), declared AS (
    SELECT column_name, column_type, row_number() OVER ()::INT AS position FROM (DESCRIBE taxi_trips)
)
SELECT column_name, position, count(name) AS row_count, count(name) - count(cell) AS null_count,
    count(*) FILTER (trimmed = '') AS blank_count,
    count(*) FILTER (trimmed NOT IN ('', cell)) AS padded_count,
    count(*) FILTER (column_type IN ('BIGINT', 'DOUBLE') AND try_cast(cell AS DOUBLE) < 0) AS negative_count,
    count(DISTINCT cell) AS distinct_count
FROM declared LEFT JOIN cells ON name = column_name
GROUP BY column_name, position
