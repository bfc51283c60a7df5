"""Keyed randomness.

Every random choice (splits, folds, batches, synthetic rows, noise) is a pure function of a seed, a purpose
and the row's own key columns, so results repeat for a seed and never depend on how rows are partitioned.

``u = (first 13 hex digits of md5("seed|purpose|k1|k2...") + 0.5) / 2^52`` lies strictly inside (0, 1).
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TWO_POW_52 = float(2**52)
NULL_TOKEN = "\\N"


def _key_part(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TOKEN))


def zone_free(df: DataFrame, columns) -> list[Column]:
    """The columns as keys that read the same in every session time zone: points in time as microseconds."""
    return [F.unix_micros(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c) for c in columns]


def key_text(*keys) -> Column:
    """The keys as one text. It stands for them where one row takes several draws, so that its numbers are turned into text once."""
    return F.concat_ws("|", *[_key_part(k) for k in keys])


def keyed_uniform(seed, purpose: str, *keys) -> Column:
    """A uniform draw in (0, 1) determined by the seed, the purpose text and the key columns."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [_key_part(k) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return (F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def laplace_from_uniform(u: Column, scale) -> Column:
    """Inverse-CDF Laplace draw with the given scale (a number or a column)."""
    v = u - F.lit(0.5)
    scale_col = scale if isinstance(scale, Column) else F.lit(float(scale))
    return -scale_col * F.signum(v) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(v))


def gaussian_from_uniforms(u1: Column, u2: Column) -> Column:
    """Standard normal draw by the Box-Muller transform."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def row_fingerprint(columns) -> list[Column]:
    """Key columns that identify a row by its whole content; equal rows share a fingerprint."""
    return [F.col(c) for c in columns]


def keyed_uniform_value(seed, purpose: str, *keys) -> float:
    """The same draw as :func:`keyed_uniform`, for the few parameter values updated on the driver."""
    text = "|".join([str(seed), purpose] + [NULL_TOKEN if k is None else str(k) for k in keys])
    digest = hashlib.md5(text.encode("utf-8")).hexdigest()
    return (int(digest[:13], 16) + 0.5) / TWO_POW_52


def laplace_value(u: float, scale: float) -> float:
    v = u - 0.5
    return -scale * math.copysign(1.0, v) * math.log(1.0 - 2.0 * abs(v)) if v != 0 else 0.0
