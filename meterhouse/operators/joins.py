"""Joins that stay balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per key.

    Spark broadcasts the lookup if its measured size is small. Otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE only does this when the join reads both shuffles
    directly, which is not the case if one side was just grouped by the join key. Adding a key hash to the condition
    forces dedicated shuffles and provides a cheap numeric sort key ahead of long paths or wide rows.
    """
    dtypes = dict(df.dtypes)
    left_keys = [f"`{key}`" for key in on]
    right_keys = [f"`_lookup_{key}`" for key in on]
    renamed = lookup.selectExpr(
        *(
            f"try_cast(`{key}` AS {dtypes[key]}) AS {alias}"
            for key, alias in zip(on, right_keys, strict=True)
        ),
        *(f"`{name}`" for name in lookup.columns if name not in on),
    )
    hash_condition = (
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    )
    key_conditions = [
        f"{key} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in zip(left_keys, right_keys, strict=True)
    ]
    return df.join(
        renamed, expr(" AND ".join([hash_condition, *key_conditions])), how
    ).drop(*renamed.columns[: len(on)])
