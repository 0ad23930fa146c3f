"""The six models: staged trips, daily metrics, work sessions and the three marts."""
