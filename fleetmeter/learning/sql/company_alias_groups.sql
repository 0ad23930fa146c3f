WITH RECURSIVE names AS MATERIALIZED (
    SELECT taxi_company, replace(taxi_company, ' ', '') AS compact, count(*) AS trips
    FROM ${stage_trips}
    WHERE compact <> ''
    GROUP BY taxi_company
), links AS MATERIALIZED (
    SELECT own.taxi_company AS one, other.taxi_company AS another
    FROM names own JOIN names other ON abs(len(own.compact) - len(other.compact)) <= 1
    WHERE levenshtein(own.compact, other.compact) <= 1
), reached(origin, member) AS (
    FROM links
    UNION
    SELECT origin, another FROM reached JOIN links ON member = one
)
SELECT origin AS taxi_company, max(trips) FILTER (member = origin) AS trips,
    first(member ORDER BY trips DESC, member) AS main_company,
    count(*) AS group_names, sum(trips)::BIGINT AS group_trips
FROM reached JOIN names ON member = names.taxi_company
GROUP BY origin
