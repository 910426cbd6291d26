"""Type 2 slowly changing dimensions: feed validation, merges, stewardship, time travel and audits.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive); a null end
means open-ended. A withdrawn version stays in the table with an empty validity interval.
"""
