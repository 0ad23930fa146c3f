WITH usual AS (
    SELECT taxi_id, taxi_company
    FROM ${recent_days}
    WHERE taxi_company IS NOT NULL
    GROUP BY taxi_id, taxi_company
    QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY count(*) DESC, taxi_company) = 1
), taxis AS (
    SELECT taxi_id, taxi_company, driver_earnings_per_active_day FROM ${top_earners} LEFT JOIN usual USING (taxi_id)
)
SELECT *, count(*) OVER company AS peers, median(driver_earnings_per_active_day) OVER company AS peer_median,
    driver_earnings_per_active_day / nullif(peer_median, 0) AS ratio_to_median,
    dense_rank() OVER (company ORDER BY -round(driver_earnings_per_active_day, 9)) AS rank_in_company
FROM taxis
WHERE taxi_company IS NOT NULL
WINDOW company AS (PARTITION BY taxi_company)
UNION ALL BY NAME
FROM taxis WHERE taxi_company IS NULL
