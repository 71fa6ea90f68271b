"""Reading staging tables and CSV exports; publishing tables, typed sinks and snapshots."""
