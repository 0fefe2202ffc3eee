"""DataFrame operations of the jobs: validation, statistics, ordered scans, reports and sketches."""
