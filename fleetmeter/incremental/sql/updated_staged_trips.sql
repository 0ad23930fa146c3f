WITH taxi_trips AS ${updated_trips} FROM ${stage_trips}
