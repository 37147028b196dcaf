"""Reading landed telemetry and writing reports and histories."""
