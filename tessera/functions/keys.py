"""Deterministic keys and row checksums.

Keys are computed from the values alone, so the same combination gets the same
key on every run and at every data size, with no shuffle to assign them.
NULL and empty text are told apart by hashing an is-NULL flag with each value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unit separator between encoded values of a key.
KEY_SEPARATOR = "\u001f"


def key_text(*cols) -> Column:
    """Unambiguous text of a value combination: 'V' + value, or 'N' for NULL, joined by a separator."""
    parts = [F.coalesce(F.concat(F.lit("V"), _col(c).cast("string")), F.lit("N")) for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def stable_key(*cols) -> Column:
    """Published 60-bit key of a value combination: the first 15 hex digits of MD5 of ``key_text``.

    Depends on the values alone, so it is the same on every run, at every
    data size and in any engine that has MD5.
    """
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("bigint")


def row_salt(*cols) -> Column:
    """Fast 64-bit hash of values, for spreading rows over tasks (not a published key)."""
    return F.xxhash64(*[_col(c) for c in cols])


def row_hash(*cols) -> Column:
    """SHA-256 over the digests of the values, for change detection; NULL has a mark that is no digest."""
    return F.sha2(F.concat_ws(",", *[F.coalesce(F.sha2(_col(c).cast("string"), 256), F.lit("N")) for c in cols]), 256)
