"""Reading, aligning and landing telemetry tables."""
