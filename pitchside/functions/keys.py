"""Hashed surrogate keys for dimensions, facts and the membership bridge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL key part before hashing, so that a key is
# never NULL.  It must equal the warehouse convention for keys to line up.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, NULLs replaced, joined by '-'."""
    texts = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"),
                        F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def row_digest(*columns: str) -> list[Column]:
    """128 bits, as two columns, that stand for a row's values when rows are only compared.

    Rows with several hexadecimal keys are many times longer.  A NULL differs from every value.
    """
    missing = F.array(*[F.col(c).isNull() for c in columns])
    return [F.xxhash64(F.lit(part), missing, *columns).alias(f"digest_{part}") for part in (0, 1)]
