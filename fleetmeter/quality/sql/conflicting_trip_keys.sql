WITH differences AS (
    SELECT trip_key, name
    FROM (SELECT unique_key AS trip_key, COLUMNS(*)::VARCHAR FROM ${stage_trips})
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE trip_key)))
    GROUP BY ALL
    HAVING count(DISTINCT [cell]) > 1
)
SELECT unique_key, count(*) AS row_count,
    count(DISTINCT taxi_id) AS taxi_count, count(DISTINCT trip_date) AS date_count,
    min(revenue)::DOUBLE AS min_revenue, max(revenue)::DOUBLE AS max_revenue,
    (SELECT string_agg(name, ',' ORDER BY name) FROM differences WHERE trip_key = unique_key) AS differing_columns
FROM ${priced_trips}
GROUP BY unique_key
HAVING count(*) > 1
