SELECT taxi_id, overworker_rank, total_working_hours, total_revenue, rank_by_total_revenue,
    coalesce(rank_by_total_revenue <= 10, false) AS in_revenue_top_10,
    coalesce(rank_by_total_revenue <= 100, false) AS in_revenue_top_100,
    count(*) FILTER (in_revenue_top_10) OVER () AS overlap_top_10,
    count(*) FILTER (in_revenue_top_100) OVER () AS overlap_top_100
FROM ${leading_overworkers} LEFT JOIN ${top_earners} USING (taxi_id)
