"""Data quality checks and match weights learned from the data.

All work that scales with data volume runs in Spark. Each model is a small set of parameters,
stored as a versioned table and applied as a column expression or a bounded broadcast.
"""
