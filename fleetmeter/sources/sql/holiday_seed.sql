WITH fields AS (
    SELECT unnest(regexp_extract(
        line, '^("[0-9-]{10}"|[0-9-]{10}),(?:"((?:[^"]|"")+)"|([^,"]+))$', ['day', 'quoted', 'bare']
    ))
    FROM holiday_csv_lines
)
SELECT try_strptime(trim(day, '"'), '%Y-%m-%d')::DATE AS holiday_date,
    concat(replace(quoted, '""', '"'), bare) AS holiday_name
FROM fields
WHERE holiday_date IS NOT NULL
