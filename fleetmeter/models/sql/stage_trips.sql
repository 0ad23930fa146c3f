SELECT DISTINCT * RENAME (company AS taxi_company)
FROM (SELECT * EXCLUDE (taxi_company) REPLACE (taxi_company AS company) FROM ${cleaned_trips})
