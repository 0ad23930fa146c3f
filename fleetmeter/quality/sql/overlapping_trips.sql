WITH spans AS MATERIALIZED (
    SELECT row_number() OVER () AS id, taxi_id, trip_start_timestamp AS began, trip_end_timestamp AS ended
    FROM ${stage_trips}
    WHERE ended > began
), met AS (
    SELECT own.taxi_id, own.began, count(*) > 1 AS has_overlap, count(*) FILTER (other.began <= own.began) AS under_way
    FROM spans own JOIN spans other
        ON own.taxi_id = other.taxi_id AND other.began < own.ended AND own.began < other.ended
    GROUP BY own.id, own.taxi_id, own.began
)
SELECT taxi_id, count(*) AS trips, count(*) FILTER (has_overlap) AS overlapping_trips, max(under_way) AS max_concurrent,
    first(began ORDER BY under_way DESC, began) AS first_peak_timestamp
FROM met
GROUP BY taxi_id
HAVING bool_or(has_overlap)
