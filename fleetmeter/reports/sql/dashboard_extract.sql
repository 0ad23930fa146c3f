SELECT report, item, measure, value, segment FROM (
    SELECT 'top_100_tip_earners' AS report, *
    FROM (SELECT taxi_id AS item, COLUMNS('tips|trips|days')::DOUBLE FROM ${top_tip_earners})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
    UNION ALL BY NAME
    SELECT 'top_100_overworkers' AS report, *
    FROM (SELECT taxi_id AS item, COLUMNS('overworker|hours|pct|trips')::DOUBLE FROM ${leading_overworkers})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
    UNION ALL BY NAME
    SELECT 'holiday_impact_summary' AS report, *
    FROM (SELECT holiday_name AS item, COLUMNS(* EXCLUDE (holiday_name, worst_date))::DOUBLE FROM ${holiday_impact_summary})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
    UNION ALL BY NAME
    SELECT 'overworker_revenue_overlap' AS report, *
    FROM (SELECT taxi_id AS item, COLUMNS('rank|total|overlap')::DOUBLE FROM ${overworker_revenue_overlap})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
    UNION ALL BY NAME
    SELECT 'efficient_earners' AS report, *
    FROM (SELECT taxi_id AS item, segment, COLUMNS('earnings|trips')::DOUBLE FROM ${efficient_earners})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item, segment))))
)
