"""DataFrame-in, DataFrame-out operators over fleet telemetry."""
