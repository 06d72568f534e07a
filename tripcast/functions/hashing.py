"""Random draws made from a row's own values, so that row order and retries cannot change them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

_HASH_BUCKETS = 10_000


def uniform_hash(seed: int, *values: Column | str) -> Column:
    """A number in [0, 1) that is equal for equal values."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(2**53)


def assign_holdout_fold(key: Column, share: float = 0.2, seed: int = 42) -> Column:
    """``valid`` for about ``share`` of the keys and ``train`` for the others.

    The draw is the first eight hex digits of the MD5 of ``seed:key``, modulo 10000, which any
    other tool can reproduce.
    """
    digits = substring(md5(concat(lit(f"{seed}:"), key.cast("string"))), 1, 8)
    slot = conv(digits, 16, 10).cast("long") % _HASH_BUCKETS
    return when(slot < round(share * _HASH_BUCKETS), "valid").otherwise("train")


def assign_kfold(key: Column, folds: int, seed: int = 42) -> Column:
    """One of ``folds`` equally likely folds, numbered from 0."""
    return floor(uniform_hash(seed, key) * folds)
