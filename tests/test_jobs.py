"""End-to-end job tests, from raw files to published results."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shelfcast import queries
from shelfcast.cli import main
from shelfcast.config import Config
from shelfcast.operators.features import FeatureSet
from tests.frames import create_single_store_sources


def read_part_files(directory: Path, file_format: str = "parquet") -> pd.DataFrame:
    reader = pd.read_csv if file_format == "csv" else pd.read_parquet
    return pd.concat(
        map(reader, directory.rglob(f"part-*.{file_format}")), ignore_index=True
    )


@pytest.fixture
def shop_config(tmp_path) -> Config:
    return Config(
        output=str(tmp_path),
        raw=create_single_store_sources(tmp_path / "raw", items=4, days=120),
        features=FeatureSet(lags=(7,), windows=(), prices=False, target_encoding=False),
    )


def test_cli_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries.all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
