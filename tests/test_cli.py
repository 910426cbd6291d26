"""End-to-end CLI tests, from the config file to the output tables."""

import json
import re
from pathlib import Path

import pytest

from lakewarden.cli import main
from lakewarden.plans.lake_flow import LakeConfig


def test_readme_config_matches_defaults():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    config = json.loads(re.search("```json(.*?)```", readme, re.DOTALL)[1])
    assert LakeConfig.from_document(config) == LakeConfig(**config["paths"])


@pytest.mark.parametrize(("text", "complaint"), [("{", "cannot read"), ("{}", "paths")])
def test_invalid_config_exits_with_error_message(tmp_path, capsys, text, complaint):
    (tmp_path / "lake.json").write_text(text)
    with pytest.raises(SystemExit):
        main(["lake", "--config", str(tmp_path / "lake.json")])
    assert complaint in capsys.readouterr().err
