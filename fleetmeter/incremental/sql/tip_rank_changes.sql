WITH old AS ${top_earners}, new AS (WITH taxi_trips AS ${updated_trips} FROM ${top_earners})
SELECT taxi_id,
    CASE WHEN old.taxi_id IS NULL THEN 'entered' WHEN new.taxi_id IS NULL THEN 'left' ELSE 'stayed' END AS change,
    old.total_tips AS old_total_tips, new.total_tips AS new_total_tips,
    old.rank_by_total_tips AS old_rank, new.rank_by_total_tips AS new_rank, old_rank - new_rank AS rank_gain,
    max(new.period_start_date) OVER () AS new_period_start_date,
    max(new.period_end_date) OVER () AS new_period_end_date
FROM old FULL JOIN new USING (taxi_id)
