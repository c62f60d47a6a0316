"""Seeded, key-based train/test assignment.

A row trains when the first eight hex digits of ``md5("<seed>:<key>")``, read
as an integer, modulo 100 fall below the training percentage.  The result
depends only on the key, so it is identical under any partitioning, row order
or rerun, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 12345
DEFAULT_TRAIN_PERCENT = 80


def split_bucket(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """0-99 bucket of a key under the given seed."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_train(key: Column | str, seed: int = DEFAULT_SEED,
             train_percent: int = DEFAULT_TRAIN_PERCENT) -> Column:
    """True for training rows, false for test rows."""
    return split_bucket(key, seed) < train_percent


def train_test_split(df: DataFrame, key: str = "incident_id", seed: int = DEFAULT_SEED,
                     train_percent: int = DEFAULT_TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test) by the hash of ``key``; both are lazy filters of ``df``."""
    flag = is_train(key, seed, train_percent)
    return df.filter(flag), df.filter(~flag)
