"""Small numeric helpers evaluated on aggregated rows."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.DoubleType())
def erfc(x: pd.Series) -> pd.Series:
    """Complementary error function; Spark has no built-in one."""
    return x.map(lambda v: math.erfc(v) if v is not None and not math.isnan(v) else None)
