"""Tests for which saved model a job loads, and that only training jobs overwrite saved models."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from flatlens.models.learners import RandomForest
from flatlens.plans import investing
from flatlens.plans.sql import load_query_definitions
from tests.building import update

SQL = load_query_definitions()
FOREST = RandomForest(trees=3, depth=8)


def read_file_contents(*folders):
    return {
        path: path.read_bytes()
        for folder in folders
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_default_models_predict_plausible_yields(spark, medium_dir):
    citywide_row = (
        investing.predicted_yield_breakdown(spark, medium_dir)
        .filter("distance_to_center_group = 'All'")
        .first()
    )
    assert (
        citywide_row.median_yield_pct / 2
        < citywide_row.avg_yield_pct
        < 2 * citywide_row.median_yield_pct
    )
    assert (
        investing.top_yield_districts(spark, medium_dir)
        .dropna(subset="investment_score")
        .count()
        == 10
    )
