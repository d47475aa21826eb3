"""Tests for assembling a global model's input feature array."""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import functions as F

from shelfcast.models.stages import INPUTS, MISSING_SENTINEL, InputAssembler
from shelfcast.session import TUNING_CONF
from tests.frames import column, create_df


def test_wide_input_keeps_upstream_stages_within_codegen_method_limit(
    spark, setting, tmp_path, capsys
):
    input_cols = [f"input_{i}" for i in range(70)]
    spark.range(3).select(
        *(F.nullif("id", F.lit(1)).alias(name) for name in input_cols)
    ).write.parquet(f"{tmp_path}/rows")
    setting("spark.sql.adaptive.enabled", "false")
    InputAssembler(names=input_cols).transform(
        spark.read.parquet(f"{tmp_path}/rows")
    ).select(INPUTS).explain("codegen")
    max_method_size = max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )
    assert max_method_size <= int(TUNING_CONF["spark.sql.codegen.hugeMethodLimit"])


def test_inputs_are_float32_and_missing_values_use_sentinel(spark):
    df = create_df(
        spark, [(1, 7, 0.1), (2, None, math.nan)], "place int, count int, share double"
    )
    inputs = column(
        InputAssembler(names=["count", "share"]).transform(df), INPUTS, ["place"]
    )
    assert (
        inputs == np.float32([[7, 0.1], [MISSING_SENTINEL, MISSING_SENTINEL]]).tolist()
    )
