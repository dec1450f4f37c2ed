"""Reading the telemetry archive, parsing captured command output and
maintaining stored tables."""
