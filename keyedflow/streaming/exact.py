"""Hand integers to pandas steps unchanged.

pandas turns an integer column with nulls into floating-point numbers, which rounds large
ones. So nulls travel as zeros beside a column of bits that tells where they were.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = "__missing_integers"
_INTEGERS = ("tinyint", "smallint", "int", "bigint")


def integer_columns(df: DataFrame, keys: list[str]) -> list[str]:
    """The whole-number columns of ``df`` that are not keys, at most 63."""
    return [c for c, kind in df.dtypes if kind in _INTEGERS and c not in keys][:63]


def with_marked_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls in ``columns`` by zeros and add the bits that mark them."""
    bits = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        bits = bits.bitwiseOR(F.when(F.col(c).isNull(), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    filled = {c: F.coalesce(F.col(c), F.lit(0).cast(dict(df.dtypes)[c])) for c in columns}
    return df.withColumn(MISSING, bits).withColumns(filled)


def restored(rows: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Undo :func:`with_marked_nulls` in a step: nullable integer columns with exact values."""
    bits = rows[MISSING].to_numpy(np.int64)
    exact = {c: pd.arrays.IntegerArray(rows[c].to_numpy(), bits >> i & 1 == 1) for i, c in enumerate(columns)}
    return rows.drop(columns=MISSING).assign(**exact)
