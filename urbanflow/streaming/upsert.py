"""Keyed upserts where a later version of a row replaces an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.streaming.store import SnapshotStore


def keep_latest(stored: DataFrame, incoming: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the greatest ``order``; on a tie the stored row stays.

    A single aggregation over the union (partial aggregate before the shuffle),
    so a key with many versions never gathers its rows in one task.
    """
    cols = stored.columns
    both = (stored.select(*cols, F.lit(1).alias("_stored"))
            .unionByName(incoming.select(*cols, F.lit(0).alias("_stored"))))
    others = [c for c in cols if c not in (key, order)]
    best = F.max(F.struct(F.col(order), F.col("_stored"), *[F.col(c) for c in others])).alias("_v")
    return both.groupBy(key).agg(best).select(*[F.col(key) if c == key else F.col("_v")[c].alias(c) for c in cols])


def upsert_by_day(spark: SparkSession, rows: DataFrame, store_path: str, key: str = "trip_id",
                  order: str = "received_at", days_per_commit: int = 31,
                  stop_after_commits: int | None = None) -> SnapshotStore:
    """Apply ``rows`` to the target in batches by calendar day of ``order``.

    A committed version names each day with a digest of its rows.  Calling this
    again after a stop resumes where the last commit ended; a day that has
    received late rows since is merged again.  A commit takes at least
    ``days_per_commit`` days, and more until it brings as many rows as were
    applied before, so the rows written in all stay in proportion to the input.
    Since the merge keeps the greatest version per key, the target does not
    depend on how days are grouped.
    ``stop_after_commits`` ends the run early (used to exercise restarts).
    """
    store = SnapshotStore(spark, store_path)
    day = F.date_format(F.col(order), "yyyy-MM-dd")
    found = rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("many"), F.sum(F.xxhash64(key, order) % 1_000_000_007).alias("digest"))
    days = found.where("day is not null").orderBy("day").collect()
    batches = {r["day"]: f"{r['day']}/{r['many']}/{r['digest']}" for r in days}
    many = {r["day"]: r["many"] for r in days}
    done = store.applied()
    pending = [d for d, batch in batches.items() if batch not in done]
    applied = sum(many.values()) - sum(many[d] for d in pending)
    commits = 0
    while pending and (stop_after_commits is None or commits < stop_after_commits):
        take, brought = 0, 0
        while take < len(pending) and (take < days_per_commit or brought < applied):
            brought += many[pending[take]]
            take += 1
        chunk, pending = pending[:take], pending[take:]
        batch = rows.where(day.isin(chunk))
        merged = keep_latest(store.read("target", rows.schema), batch, key, order)
        store.commit({"target": merged}, [batches[d] for d in chunk])
        applied += brought
        commits += 1
    return store
