"""Tests for overwritable tables and scratch storage."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from lakewarden import RunContext
from lakewarden.errors import (
    LakewardenError,
)
from lakewarden.sources.scratch import create_scratch_folder

DAYS_SCHEMA = "n long, day date"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def make_run_context():
    return RunContext("test")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(LakewardenError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")
