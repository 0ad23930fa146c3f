WITH counted AS (
    SELECT company, count(*) AS row_count FROM taxi_trips WHERE company IS NOT NULL GROUP BY company
), named AS (
    SELECT company, upper(regexp_replace(trim(company, ${white_space}), '[^a-zA-Z0-9 ]', '', 'g')) AS taxi_company,
        row_count
    FROM counted
)
SELECT *, count(*) OVER same_name AS spellings, row_count / sum(row_count) OVER same_name AS share,
    row_number() OVER (same_name ORDER BY row_count DESC, company) = 1 AS is_main
FROM named
WINDOW same_name AS (PARTITION BY taxi_company)
