"""Row-level data quality rules, scorecards, quality gates, sampling, profiling and orphan checks."""
