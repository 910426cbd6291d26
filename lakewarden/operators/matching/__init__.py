"""Entity resolution: find and merge duplicate master records.

The operators take *records* with the columns ``id``, ``block`` (the blocking key) and ``name``.
Block and name are normalised text. Only records in the same block are compared, and records with
null or equal ids are never paired.
"""
