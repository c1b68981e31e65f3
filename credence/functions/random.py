"""Seeded per-row uniform values that do not depend on partitioning.

``uniform(salt)`` is the first 32 bits of ``md5("salt:seed:id")`` divided by 2^32. The value
depends only on the row's id, so rows that share an id make the same decision, and a recomputed
partition (after a lost executor) gives the same sample and split. Each purpose takes its own
salt; otherwise every row kept by one decision would be correlated with the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296.0

# Salts used by the preparation and training jobs, one per purpose.
BALANCE = "balance"
SPLIT = "split"
SAMPLE = "sample"
SHUFFLE = "shuffle"
FOLD = "fold"


def uniform(salt: str, id_col: Column | str = "id", seed: int = DEFAULT_SEED) -> Column:
    """Deterministic value in [0, 1) for each row, from its id and a purpose salt."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), ident))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def uniform_sql(salt: str, id_expr: str = "id", seed: int = DEFAULT_SEED) -> str:
    """The same value written for DuckDB, used by the SQL restatements of the jobs."""
    return (f"(CAST('0x' || substr(md5('{salt}:{seed}:' || {id_expr}), 1, 8) AS BIGINT)"
            f" / 4294967296.0)")
