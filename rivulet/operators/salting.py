"""Salted equi-joins: split every key of the large side over several partitions.

The large side gets a salt from its row position (stable for a given scan, different
for every copy of a row); the small side is replicated once per salt. A key holding a
third of the large side then spreads over ``salts`` partitions, whether or not adaptive
execution can recognise the join as skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def salted_join(large: DataFrame, small: DataFrame, keys: Sequence[str], salts: int = 16,
                how: str = "inner") -> DataFrame:
    """``large.join(small, keys, how)`` with each key split ``salts`` ways."""
    tagged = large.select("*", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).alias(SALT))
    copies = small.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias(SALT))
    return tagged.join(copies, [*keys, SALT], how).drop(SALT)
