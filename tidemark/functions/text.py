"""Text normalisation for free-text search terms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_term(col: Column | str) -> Column:
    """Unicode NFC, surrounding white space trimmed, inner runs collapsed to one space, lower case.

    Spark has no Unicode normalisation function, so this is an Arrow-batched pandas UDF; callers
    apply it to the few rows that carry a term, after every filter.
    """
    # Defined here, not at module level, so it ships to Python workers by value and they need
    # not import this package.
    def normalise_batch(terms: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            return " ".join(unicodedata.normalize("NFC", s).split()).lower()

        return terms.map(one)

    udf = F.pandas_udf(normalise_batch, "string")
    return udf(F.col(col) if isinstance(col, str) else col)
