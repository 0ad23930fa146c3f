WITH pairs AS (
    SELECT indicator, level, total_revenue
    FROM (SELECT * FROM ${taxi_workload} JOIN ${top_earners} USING (taxi_id))
    UNPIVOT (level FOR indicator IN (total_working_hours, long_shift_pct, short_break_pct))
), ranked AS (
    -- The rank from below less the rank from above is the mean rank, shifted and doubled.
    SELECT *,
        rank() OVER (own ORDER BY round(level, 9)) - rank() OVER (own ORDER BY -round(level, 9)) AS level_rank,
        rank() OVER (own ORDER BY total_revenue) - rank() OVER (own ORDER BY -total_revenue) AS revenue_rank
    FROM pairs
    WINDOW own AS (PARTITION BY indicator)
)
SELECT indicator, count(level) AS taxis, nullif(corr(level, total_revenue), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(level_rank, revenue_rank), 'NaN'::DOUBLE) AS spearman
FROM unnest(['total_working_hours', 'long_shift_pct', 'short_break_pct']) indicators(indicator)
LEFT JOIN ranked USING (indicator)
GROUP BY indicator
