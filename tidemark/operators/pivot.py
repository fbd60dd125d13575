"""Long-to-wide parameter promotion.

Two routes give the same columns. :func:`pivot_params` groups an unnested parameter table;
:func:`promote_params` reads the keys straight out of each row's bag with higher-order functions,
which needs neither the explode nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import bag_lookup


def promote_params(df: DataFrame, keys: Mapping[str, str], bag: str = "event_params") -> DataFrame:
    """Add one column per chosen key: the smallest value text of that key in the row's bag."""
    return df.select("*", *[bag_lookup(bag, k).alias(col) for k, col in keys.items()])


def pivot_params(params: DataFrame, group_cols: Sequence[str], keys: Mapping[str, str],
                 key_col: str = "param_key", value_col: str = "param_value") -> DataFrame:
    """Group an unnested table by ``group_cols`` and pivot the chosen keys into columns.

    The key list is given, so no discovery job runs. ``min`` is used instead of an arbitrary pick:
    it is deterministic and (unlike ``any_value`` in a pivot) never drops a present value. Rows
    whose keys are all unchosen still give a row, with NULLs.
    """
    aggs = [F.min(F.when(F.col(key_col) == F.lit(k), F.col(value_col))).alias(col) for k, col in keys.items()]
    return params.groupBy(*group_cols).agg(*aggs)
