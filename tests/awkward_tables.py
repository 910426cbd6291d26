"""Small test tables covering the edge cases that their schemas allow.

All values, including the corrupted ones, are synthetic. They are sampled from low-cardinality
domains so that ties, duplicates, nulls and overlaps are common.
"""

import hashlib
import random
from datetime import datetime

import pyarrow.parquet as pq
from lakewarden.operators.dimension.stewardship import REQUEST_SCHEMA
from lakewarden.taxi.zones import LOOKUP_SCHEMA

NAN = float("nan")
ZONE_IDS = [-3, 0, *range(1, 25), 2**40, 2**62]
BOROUGHS = ["Old Town", "old  town.", " Old Town", "Harbor", "", "--", "12"]
NAMES = [
    *(
        "Mill Park",
        "mill--park.",
        "Mill Parks",
        "Mill\tPark\n",
        "Hill Park",
        " Mill Park ",
    ),
    *(
        "Harbor Point North",
        "Harbor Point Norte",
        "Harbor Point South",
        "Harbor Pointe North",
    ),
    *("Governors Island North", "Governor's Island North", "Governors Island Nort"),
    *(
        "Große Straße",
        "GROSSE STRASSE",
        'The "Yards", East\\',
        "Two\r\nLines",
        "#1",
        "N/A",
    ),
    *("", " ", "??", "港区", "A", "B", "007", "Quay " * 60, "Quay " * 59 + "Key"),
]
SERVICE_ZONES = ["Core", "core", "Core ", "Outer", ""]
PAST_RUN_IDS = [f"past{index}" for index in range(8)]
TIMESTAMPS = [
    datetime(2024, 9, 2, 2),
    datetime(2025, 1, 1),
    datetime(2025, 1, 10, 0, 0, 0, 1),
    datetime(2025, 2, 1),
    datetime(2025, 2, 15),
    datetime(2025, 2, 22),
]
# The first timestamp precedes the Unix epoch; the second falls in a DST gap in many time zones.
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 900000),
    datetime(2025, 3, 9, 2, 30),
]
