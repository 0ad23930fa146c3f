SELECT holiday_date, upper(trim(holiday_name, ${white_space})) AS holiday_name FROM holidays
