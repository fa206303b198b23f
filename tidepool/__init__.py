"""tidepool: Spark jobs for app-event analytics and file-drop ETL.

Daily active users (paid and free) from day-partitioned event logs, CSV and
Shift-JIS loads from landed objects, and line transforms, written as
DataFrame-to-DataFrame functions with I/O at the edges so the same transform
runs in a batch job and inside a streaming micro-batch.
"""

__all__ = ["session", "tables"]
