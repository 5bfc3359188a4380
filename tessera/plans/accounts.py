"""Ledger jobs: daily net exposure and daily closing balances.

Records sharing a txn_id are versions of one transaction; only the latest
(by event time, then first arrival) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timeparse import parse_seconds
from tessera.operators.modelling import periodic_snapshot
from tessera.sources.tables import read_table


def kept_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per txn_id: latest event time, then the smallest arrival_seq; NULL amount as 0.

    A partial-aggregate max over (event_ts, -arrival_seq) instead of a
    per-transaction window.
    """
    t = (read_table(spark, data_dir, "account_txns")
         .withColumn("event_ts", parse_seconds("event_time")).where(F.col("event_ts").isNotNull()))
    packed = F.struct(F.col("event_ts"), (-F.col("arrival_seq")).alias("neg_seq"), "account_id", "amount")
    return (t.groupBy("txn_id").agg(F.max(packed).alias("w"))
            .select("txn_id", "w.account_id", F.coalesce("w.amount", F.lit(0)).alias("amount"),
                    F.to_date("w.event_ts").alias("dt"), "w.event_ts", (-F.col("w.neg_seq")).alias("arrival_seq")))


def daily_net_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed amount per day and account over the kept transaction records."""
    return (kept_transactions(spark, data_dir).groupBy("dt", "account_id")
            .agg(F.sum("amount").cast("bigint").alias("net_amount")))


KEPT_TXNS_CTE = """
k AS (SELECT * FROM (
  SELECT *, CAST(ts AS DATE) AS dt, row_number() OVER (PARTITION BY txn_id ORDER BY ts DESC, arrival_seq) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM account_txns)
  WHERE ts IS NOT NULL) WHERE rn = 1)
"""

DAILY_NET_EXPOSURE_SQL = "WITH " + KEPT_TXNS_CTE + """
SELECT dt, account_id, SUM(COALESCE(amount, 0))::BIGINT AS net_amount FROM k GROUP BY 1, 2
"""


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing balance per account from its first day to the last day of the ledger.

    Days without movement carry the previous balance (periodic snapshot);
    the running sum runs over daily rows, at most one per account and day.
    """
    snap = periodic_snapshot(kept_transactions(spark, data_dir), "account_id", "dt", "amount")
    return snap.select("account_id", "dt", F.col("net_amount").cast("bigint"), F.col("balance").cast("bigint"))


ACCOUNT_DAILY_BALANCE_SQL = "WITH " + KEPT_TXNS_CTE + """,
d AS (SELECT account_id, dt, SUM(COALESCE(amount, 0)) AS net FROM k GROUP BY 1, 2),
s AS (SELECT account_id, CAST(g AS DATE) AS dt FROM (SELECT account_id, min(dt) AS f FROM d GROUP BY 1) a,
      (SELECT max(dt) AS l FROM d) m, generate_series(a.f, m.l, INTERVAL 1 DAY) t(g))
SELECT s.account_id, s.dt, COALESCE(d.net, 0)::BIGINT AS net_amount,
       SUM(COALESCE(d.net, 0)) OVER (PARTITION BY s.account_id ORDER BY s.dt)::BIGINT AS balance
FROM s LEFT JOIN d ON s.account_id = d.account_id AND s.dt = d.dt
"""


def drawdowns(movements: DataFrame, key: str, bucket: Column, order: list[str], amount: str) -> DataFrame:
    """Per ``key`` the records, last and lowest balance, and the largest fall from a balance to a later one.

    Balances start at 0.  Each (key, bucket) is summed up on its own: its
    total, its highest and lowest balance and its largest fall, all counted
    from its start.  A small window over the buckets merges them, so no task
    walks through all movements of a busy key.  ``bucket`` must be monotone in
    the order.
    """
    so_far = Window.partitionBy(key, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    walked = (movements.withColumn("bucket", bucket).withColumn("balance", F.sum(amount).over(so_far)))
    walked = walked.withColumn("high", F.greatest(F.max("balance").over(so_far), F.lit(0)))
    parts = walked.groupBy(key, "bucket").agg(
        F.count(F.lit(1)).alias("records"), F.sum(amount).alias("total"), F.max("high").alias("high"), F.min("balance").alias("low"),
        F.max(F.col("high") - F.col("balance")).alias("fall"))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    merged = parts.withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    merged = merged.withColumn("peak", F.coalesce(F.max(F.col("start") + F.col("high")).over(earlier), F.lit(0)))
    return merged.groupBy(key).agg(
        F.sum("records").alias("records"), F.sum("total").alias("closing_balance"),
        F.least(F.min(F.col("start") + F.col("low")), F.lit(0)).alias("lowest_balance"),
        F.max(F.greatest("fall", F.col("peak") - F.col("start") - F.col("low"))).alias("max_drawdown"))


def account_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fall of each account's balance from a high to a later low, record by record."""
    found = drawdowns(kept_transactions(spark, data_dir), "account_id", F.date_trunc("hour", "event_ts"),
                      ["event_ts", "arrival_seq"], "amount")
    return found.select("account_id", *[F.col(c).cast("bigint") for c in found.columns[1:]])


ACCOUNT_DRAWDOWN_SQL = "WITH " + KEPT_TXNS_CTE + """,
b AS (SELECT *, SUM(COALESCE(amount, 0)) OVER w AS balance FROM k
      WINDOW w AS (PARTITION BY account_id ORDER BY ts, arrival_seq ROWS UNBOUNDED PRECEDING)),
h AS (SELECT *, greatest(0, max(balance) OVER (PARTITION BY account_id ORDER BY ts, arrival_seq ROWS UNBOUNDED PRECEDING)) AS high
      FROM b)
SELECT account_id, COUNT(*) AS records, SUM(COALESCE(amount, 0))::BIGINT AS closing_balance,
       least(0, min(balance))::BIGINT AS lowest_balance, max(high - balance)::BIGINT AS max_drawdown
FROM h GROUP BY 1
"""
