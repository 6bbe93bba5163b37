"""As-of selection of events around a per-key anchor date.

Both directions keep every event on the chosen date, duplicates included,
so ``min_by``/``row_number`` would be wrong.

Identical events are first collapsed into one row with a count, by an
aggregate whose partial step runs before the shuffle; a key with very many
events is therefore reduced map-side to its distinct (date, other columns)
rows before anything is done per key. On those reduced rows the anchor date
is joined, events on the wrong side are dropped, and a window over each
key's reduced rows finds the extreme date; the events are scanned once. The
counts are finally expanded back into one row per original event. For
purchases the reduced rows of a customer are bounded by days times dishes,
however often the customer buys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _asof(events: DataFrame, refs: DataFrame, key: str, event_date: str,
          ref_date: str, forward: bool) -> DataFrame:
    columns = events.columns
    reduced = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    side = F.col(event_date) >= F.col(ref_date) if forward else F.col(event_date) < F.col(ref_date)
    kept = reduced.join(refs, key).where(side)
    per_key = Window.partitionBy(key)
    edge = (F.min(event_date) if forward else F.max(event_date)).over(per_key)
    picked = kept.withColumn("_edge", edge).where(F.col(event_date) == F.col("_edge"))
    out = [c for c in picked.columns if c not in ("_edge", "_copies")]
    return (picked
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*out))


def first_on_or_after(events: DataFrame, refs: DataFrame, key: str,
                      event_date: str, ref_date: str) -> DataFrame:
    """Events of each key on the earliest date on or after its anchor date."""
    return _asof(events, refs, key, event_date, ref_date, forward=True)


def last_before(events: DataFrame, refs: DataFrame, key: str,
                event_date: str, ref_date: str) -> DataFrame:
    """Events of each key on the latest date strictly before its anchor date."""
    return _asof(events, refs, key, event_date, ref_date, forward=False)
