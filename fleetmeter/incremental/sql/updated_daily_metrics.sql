WITH taxi_trips AS ${updated_trips} FROM ${daily_metrics}
