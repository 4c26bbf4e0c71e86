"""A portable, seeded row hash shared by splits and folds.

h(seed, x) is the first 15 hex digits of the MD5 of the UTF-8 text "<seed>:<x>",
read as an unsigned integer (60 bits, so it always fits a signed 64-bit long).
It does not depend on partitioning or row order, and other engines can compute it
the same way, so splits are reproducible everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int, col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    text = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
