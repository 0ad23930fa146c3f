WITH taxi_trips AS ${updated_trips} FROM ${work_sessions}
