SELECT month, taxi_company, count(*) AS trips, count(*) - count(difference) AS missing_totals,
    count(*) FILTER (difference >= 0.01) AS totals_above, count(*) FILTER (difference <= -0.01) AS totals_below,
    sum(difference)::DOUBLE AS net_difference, max(abs(difference))::DOUBLE AS max_abs_difference
FROM (SELECT *, trip_total::DECIMAL(24, 6) - revenue AS difference FROM ${priced_trips})
GROUP BY month, taxi_company
