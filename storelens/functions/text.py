"""Text normalisation Columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def norm_label(c: str | Column, null_as: str | None = None) -> Column:
    """Trim and lower-case a label; optionally replace null with ``null_as``."""
    col = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.coalesce(col, F.lit(null_as)) if null_as is not None else col


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse runs of Unicode white space to one space."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark SQL has no normalisation function), Arrow-batched."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else x)

