"""Mix documents of several sources to target weights.

Each source's documents are shuffled and laid end to end, and the stream is cut
into blocks of equal word counts. A schedule of slots says which source comes
next: the bits of a slot's number, reversed, are a van der Corput point, and the
point falls into one source's share of the line. Such points spread evenly, so
every stretch of the mix is close to the target weights, not only the whole.
The k-th slot of a source takes its k-th block, starting over after the last. The mix is
a list of parts: runs of a document's words, each with its slot.

All steps are joins, windows and aggregates over short rows; texts are read
once, to count words. Running totals are built from bounded groups and one
offset for each group, so a source with most of the rows is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import cut, numbered, small
from ledgerline.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?=[\x20\x09-\x0D])(?<=[^\x20\x09-\x0D])"
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the input.
SHARE = 1.5
#: How often a document may be repeated.
MAX_REPEATS = 2
BLOCK_WORDS = 2048
#: Rows that a running total covers in one task.
GROUP_ROWS = 65_536
#: Longest schedule in powers of two, and points that one row unfolds to.
SLOT_BITS, UNFOLD_BITS = 48, 14


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """source, source_no, source_size and target words for (source, size) rows.

    The sources, by code point with null last, take the weights in turn. No
    target is above MAX_REPEATS times its source; what is cut off goes to
    the others by weight. That is one level for all: every source gets its weight
    times the level, or its limit. The level follows from running totals over
    the sources in the order in which they reach their limits.
    """
    weight = F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", weight).withColumn("limit", MAX_REPEATS * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", (share * F.sum("source_size").over(everything) - before) / rest)
            .withColumn("level", F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"),
                                              F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
            .select("source", "source_no", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def running_total(rows: DataFrame, key: str, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over the rows before, by `group` and `order`
    within each `key`, where no group is large."""
    offsets = (rows.groupBy(key, group).agg(F.sum(value).alias("_sum"))
               .withColumn("_offset", F.sum("_sum").over(Window.partitionBy(key).orderBy(group)) - F.col("_sum")))
    within = F.sum(value).over(Window.partitionBy(key, group).orderBy(*order)
                               .rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    return (rows.withColumn(name, within).join(offsets.select(key, group, "_offset"), [key, group])
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_offset"))


def reversed_bits(value: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(value), bits, "0")), 2, 10).cast("long")


def schedule(goals: DataFrame) -> DataFrame:
    """(source_no, block, words, slot): which block each slot takes, and how
    many of its words, for sources of `source_size` words with a `goal`."""
    size, goal = F.col("source_size"), F.col("goal")
    passes = F.floor(goal / size)
    goals = (goals.where("goal > 0").withColumn("blocks", F.ceil(size / BLOCK_WORDS))
             .withColumn("slots", passes * F.ceil(size / BLOCK_WORDS) + F.ceil((goal - passes * size) / BLOCK_WORDS)))
    total = goals.agg(F.sum("slots")).first()[0] or 1
    bits = max(1, (int(total) - 1).bit_length())
    if bits > SLOT_BITS:
        raise ValueError("raise BLOCK_WORDS: the schedule has too many slots")
    # each source owns a run of the 2**bits points, at least as many as it needs
    end = F.sum("slots").over(Window.orderBy("source_no")).cast("decimal(20,0)")
    bound = lambda slots: F.floor(slots * F.lit(2**bits).cast("decimal(16,0)") / F.lit(int(total))).cast("long")
    runs = goals.withColumn("first", bound(end - F.col("slots"))).withColumn("last", bound(end) - 1)
    step = 2**UNFOLD_BITS
    pieces = (runs.withColumn("piece", F.explode(F.sequence(F.floor(F.col("first") / step), F.floor(F.col("last") / step))))
              .repartition("source_no", "piece"))
    points = pieces.select("source_no", "source_size", "goal", "blocks", "slots", F.explode(F.sequence(
        F.greatest("first", F.col("piece") * step), F.least("last", F.col("piece") * step + step - 1))).alias("point"))
    slots = (points.withColumn("slot", reversed_bits(F.col("point"), bits)).withColumn("one", F.lit(1))
             .withColumn("stretch", F.floor(F.col("slot") / GROUP_ROWS)))
    ranked = running_total(slots, "source_no", "stretch", ["slot"], "one", "rank").where("rank < slots")
    start = F.col("block") * BLOCK_WORDS
    left = goal - F.floor(F.col("rank") / F.col("blocks")) * size  # words still to take in this pass
    return (ranked.withColumn("block", F.col("rank") % F.col("blocks"))
            .select("source_no", "block", F.least(F.lit(BLOCK_WORDS), size - start, left - start).alias("words"), "slot"))


def mix_parts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix of the written rows (row_key, doc_id, source, size), where row_key
    is each row's own: one row per slot and document in it, with first_word (from 0)
    and words, the run of the document's words that the slot takes; a document that is
    never taken has one row without slot. source_size and target are those of the source."""
    sources = cut(targets(docs, weights, share)
                  .withColumn("goal", F.least(F.round("target"), MAX_REPEATS * F.col("source_size")).cast("long")))
    groups = docs.count() // GROUP_ROWS + 1
    named = small(sources.withColumnRenamed("source", "_source"))
    placed = (docs.join(named, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("order", F.xxhash64("doc_id", "size", F.lit(17)))
              .withColumn("shuffled", F.pmod("order", F.lit(groups)))
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("source_no", "shuffled").orderBy("order", "doc_id", "size", "row_key"))))
    placed = running_total(placed, "source_no", "shuffled", ["place"], "size", "start")
    end = F.col("start") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))
    parts = (placed.withColumn("end", end).withColumn("block", F.explode_outer(blocks))
             .join(schedule(sources).withColumnRenamed("words", "block_words"), ["source_no", "block"], "left"))
    head = F.col("block") * BLOCK_WORDS
    first = F.greatest("start", head)
    words = F.least("end", head + F.col("block_words")) - first
    taken = F.col("block_words").isNotNull() & (words > 0)  # `least` passes over nulls
    return parts.select("row_key", "doc_id", "size", "source_size", "target", F.when(taken, F.col("slot")).alias("slot"),
                        F.when(taken, first - F.col("start")).alias("first_word"), F.when(taken, words).otherwise(0).alias("words"))


def sized(docs: DataFrame, row_key: Column, row: str = "") -> DataFrame:
    """What the mix needs of each document, written."""
    size = F.regexp_count(F.coalesce(row + "text", F.lit("")), F.lit(WORD)).cast("long")
    return cut(docs.select(row_key.alias("row_key"), F.col(row + "doc_id").cast("long").alias("doc_id"),
                           F.col(row + "source").alias("source"), size.alias("size")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per document: doc_id, size (words), source_size, target (words
    of its source in the mix), taken (words of the document in the mix, repeats
    counted) and first_slot (when it first comes up; null if never).

    A source's taken words sum to its target, rounded. No document is taken
    more than MAX_REPEATS times. A null text has no words and is never taken; a
    null source is a source. Rows that repeat a doc_id are documents of their
    own. The result depends only on the rows, not on their order or partitions.
    Other columns are ignored.
    """
    parts = mix_parts(sized(docs, F.monotonically_increasing_id()), weights, share)
    return (parts.groupBy("row_key", "doc_id", "size", "source_size", "target")
            .agg(F.sum("words").cast("long").alias("taken"), F.min("slot").alias("first_slot")).drop("row_key"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself, in order: one row per slot and document part. `text` is the part's
    words with the white space between them, other columns are the document's, and
    the column `mix` holds slot, first_word and words.

    Repeats are rows of their own, and so is each row of the input, whatever its
    doc_id. Documents that are never taken are missing. A document's column named
    mix is replaced.
    """
    rows = numbered(docs)
    parts = cut(mix_parts(sized(rows, F.col("row_key"), "row."), weights, share).where("words > 0")
                .select("row_key", F.struct("slot", "first_word", "words").alias("mix"), "size"))
    words = F.split("row.text", WORD_END, -1)  # each with the white space before it
    text = F.when(F.col("mix.words") == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(words, (F.col("mix.first_word") + 1).cast("int"), F.col("mix.words").cast("int")), ""))
    return (rows.join(small(parts), "row_key").orderBy("mix.slot", "row_key", "mix.first_word")
            .select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "mix"), "mix"))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_sources(read_table(spark, data_dir, "documents"))
