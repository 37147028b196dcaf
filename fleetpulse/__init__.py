"""fleetpulse: health analytics for fleets of database servers on Spark.

Telemetry landed from many servers (waits, file I/O, performance counters, query statistics,
settings, backups, trace events) goes in as DataFrames; counter deltas, bottleneck rankings,
capacity reports and prioritised findings come out.
"""

__version__ = "0.1.0"
