"""Row keys of the result tables.

Result rows carry a ``surrogate_key``: the lower-case hex MD5 of the key
columns as text, joined by ``-``. Dates are written ``yyyy-MM-dd``. A NULL part
is written as the token below, because ``concat_ws`` would otherwise skip it
and shift the other parts. Joins always use the natural columns, never the
hash, because ``("a-b", "c")`` and ``("a", "b-c")`` hash alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from navforge.functions._col import as_col

# Text that stands for NULL inside a surrogate key.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the columns as text joined by ``-``, NULL parts written as ``NULL_TOKEN``."""
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def md5_key(c: Column | str) -> Column:
    """MD5 of one text column; NULL stays NULL (dimension keys)."""
    return F.md5(as_col(c))
