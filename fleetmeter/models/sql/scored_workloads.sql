-- Each taxi's workload in every `period` of the relation period_sessions; overworkers have a rank.
WITH sums AS (
    SELECT period, taxi_id, count(*) AS n, sum(total_trips)::BIGINT AS trips,
        sum(round(session_duration_hours * 60)) / 60 AS hours, max(session_duration_hours) AS longest,
        sum(break_before_session_hours) AS rest, min(break_before_session_hours) AS shortest_rest,
        count_if(is_long_shift = 1)::BIGINT AS long_shifts, count_if(is_short_break = 1)::BIGINT AS short_breaks
    FROM period_sessions
    GROUP BY ALL
), scored AS (
    SELECT period, taxi_id, n AS total_sessions, hours AS total_working_hours, longest AS max_working_hours,
        trips AS total_trips, hours / n AS working_hours_per_session, trips / n AS trips_per_session,
        rest / n AS avg_break_hours, shortest_rest AS min_break_hours,
        long_shifts AS long_shift_count, long_shifts / n AS long_shift_pct,
        short_breaks AS short_break_count, short_breaks / n AS short_break_pct,
        percent_rank() OVER (PARTITION BY period ORDER BY hours NULLS FIRST) AS total_working_hours_percentile,
        0.5 * total_working_hours_percentile + 0.3 * long_shift_pct + 0.2 * short_break_pct AS overworker_score,
        10 * long_shifts >= 3 * n AND short_breaks > 0 AS is_overworker
    FROM sums
)
SELECT *, CASE WHEN is_overworker
    THEN dense_rank() OVER (PARTITION BY period, is_overworker ORDER BY -round(overworker_score, 9))
END AS overworker_rank
FROM scored
