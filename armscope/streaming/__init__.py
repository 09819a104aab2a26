"""Daily counts and the experiment report maintained incrementally as telemetry arrives."""
