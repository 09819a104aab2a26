"""Reading telemetry: Parquet tables and raw pipe-delimited logs; writing results."""
