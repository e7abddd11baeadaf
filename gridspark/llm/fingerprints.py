"""Short document fingerprints that stay close when a text changes a little.

A text's overlapping byte triplets are counted in hashed buckets.  The digest
keeps in which quartile of the counts each bucket lies, with two bits, and the
text's length on a logarithmic scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
#: Length steps to a doubling of the text, and what a step adds to a difference.
LENGTH_STEPS, LENGTH_STEP_COST = 8, 0.01
#: Mean difference of two independent quartiles; two digests that differ so much are unlike.
UNRELATED = 1.25


def digest(text: str | None) -> str:
    """Hexadecimal fingerprint of a whole text; null counts as empty."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    triplets = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    counts = np.bincount(triplets * np.uint32(0x9E3779B1) >> np.uint32(24), minlength=BUCKETS)
    cuts = np.partition(counts, (BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1))
    quartile = sum((counts > cuts[k * BUCKETS // 4 - 1]).astype(np.uint8) for k in (1, 2, 3))
    four = quartile.reshape(-1, 4)
    packed = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    length = min(255, round(LENGTH_STEPS * np.log2(len(data) + 1)))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def compare(one: pd.Series, two: pd.Series) -> pd.Series:
    """Likeness from 0 (unrelated) to 1 (equal) of each pair of fingerprints; null if either is null."""
    known = one.notna() & two.notna()
    a, b = (np.frombuffer(bytes.fromhex("".join(x[known])), np.uint8).reshape(-1, BUCKETS // 4 + 1).astype(np.int16)
            for x in (one, two))
    apart = sum(np.abs((a[:, 1:] >> k & 3) - (b[:, 1:] >> k & 3)).sum(axis=1) for k in (0, 2, 4, 6))
    score = apart / (UNRELATED * BUCKETS) + LENGTH_STEP_COST * np.abs(a[:, 0] - b[:, 0])
    result = pd.Series(np.nan, index=one.index)
    result[known] = 1 - np.minimum(score, 1)
    return result


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column.  Equal texts have equal fingerprints; null counts as empty."""
    return text.map(digest)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, see ``compare``."""
    return compare(one, two)
