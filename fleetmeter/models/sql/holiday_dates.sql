-- Each holiday with trips beside its own date and each of its baseline days.
WITH days AS (FROM ${fleet_days})
SELECT holiday.trip_date AS holiday_date, day.trip_date, day.is_holiday = 0 AS is_baseline,
    count_if(day.is_holiday = 0) OVER (PARTITION BY holiday.trip_date) AS baseline_days
FROM days holiday JOIN days day
    ON holiday.trip_date - day.trip_date BETWEEN 0 AND 28 * (1 - day.is_holiday)
WHERE holiday.is_holiday = 1
