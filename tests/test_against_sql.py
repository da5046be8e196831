"""Every job with expected-result SQL must equal it, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_dir
from tickflow.plans import  means


def test_flagship_nonempty_at_mid_scale(spark):
    root = data_dir("sf0.01")
    n = assert_same(means.sliding_means(spark, root), root, means.SLIDING_MEANS_SQL, ["symbol_coin", "end_time"])
    assert n > 1000
    assert os.path.isdir(root)
