"""Tests for binary fuse filters, snapshots and exact deduplication."""

import numpy as np
import pytest

from lakewarden.llm import snapshots
from lakewarden.llm.fuse_filter import FuseFilter

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 0.006
    assert len(fuse_filter.cells) <= 1.2 * size + 400
