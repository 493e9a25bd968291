"""Normal form of a dimension spelling: Unicode NFKC, surrounding white space
removed, lower case.  Spark has no NFKC normalisation, so this is a vectorised
pandas UDF; callers apply it to distinct values only, never to every event."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().lower()


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    return values.map(_normal, na_action="ignore")
