"""Queries over an append-only change log (key, change time, op, values...).

Time travel without a table format: the state at a point is the latest
counted change per key, dropping keys whose latest change is a delete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.windows import latest_per_key


def state_as_of(log: DataFrame, key: str, ts: str, point, inclusive: bool, order: Sequence[str],
                columns: Sequence[str], op: str = "op", deletes: Sequence[str] = ("D",)) -> DataFrame:
    """The table at ``point``: AT (inclusive) counts changes at that instant, BEFORE does not.

    ``order`` ranks a key's counted changes (newest wins); keys whose winning
    change is a delete are absent.  Returns key, order columns, op and ``columns``.
    """
    p = F.lit(point).cast("timestamp") if not hasattr(point, "_jc") else point
    counted = log.where(F.col(op).isNotNull() & ((F.col(ts) <= p) if inclusive else (F.col(ts) < p)))
    win = latest_per_key(counted, [key], list(order), [op, *columns])
    return win.where(~F.col(op).isin(*deletes))


def change_counts(log: DataFrame, batch: str, key: str, op: str = "op") -> DataFrame:
    """Inserts, updates, deletes, unknown ops and distinct keys per batch (identical rows count once)."""
    d = log.distinct()
    return d.groupBy(batch).agg(F.count_if(F.col(op) == "I").alias("inserts"),
                                F.count_if(F.col(op) == "U").alias("updates"),
                                F.count_if(F.col(op) == "D").alias("deletes"),
                                F.count_if(F.col(op).isNull() | ~F.col(op).isin("I", "U", "D")).alias("unknown"),
                                F.count_distinct(key).alias("products"))
