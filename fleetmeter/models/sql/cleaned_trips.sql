-- The raw trips that pass staging, cleaned, with their copies and any further columns.
SELECT * EXCLUDE (total_charges, broken) REPLACE (
        trim(unique_key, ${white_space}) AS unique_key, trim(taxi_id, ${white_space}) AS taxi_id,
        coalesce(fare, 0) AS fare, coalesce(tips, 0) AS tips, coalesce(tolls, 0) AS tolls, coalesce(extras, 0) AS extras,
        trim(payment_type, ${white_space}) AS payment_type, trim(pickup_location, ${white_space}) AS pickup_location,
        trim(dropoff_location, ${white_space}) AS dropoff_location
    ),
    upper(regexp_replace(trim(company, ${white_space}), '[^a-zA-Z0-9 ]', '', 'g')) AS taxi_company
FROM ${judged_trips}
WHERE len(broken) = 0
