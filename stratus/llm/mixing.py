"""Mixing sources to target weights in blocks of a fixed number of words.

Each source's documents, end to end, are cut into blocks of equal
length. The mix has as many slots for a source as its target asks for.
Every slot is sent to an output shard by an independent draw, so the
counts of a source over the shards are multinomial with an exact sum.
Slot numbers go through a pseudorandom permutation of the source's block
numbers, and slots and blocks are joined by that number. Repeats are
spread evenly: no block is taken a further time before all others of its
source have been.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.running import running_total
from stratus.llm.shared import free_name, number_rows, settle

BLOCK_WORDS = 128
MOST_REPEATS = 3
OUTPUT_SHARDS = 64
BROADCAST_SOURCES = 100_000  # more sources than this are joined by a shuffle
SLOTS_PER_RUN = 1 << 16  # slots laid out from one row
SLOTS_PER_TASK = 1 << 20
STEPS = (2_654_435_761, 2_147_483_647)  # primes; the second serves block counts that the first divides

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source its size, weight and target in words; the targets add up to all sizes.

    Sources in code point order, null last, take the weights in turn. No
    target exceeds MOST_REPEATS times the source's size; what is cut off
    goes to the others by weight. That is one common level of words per
    weight, found from the running sums of the sources that are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.select("source", "source_size", place.alias("source_no"), weight.alias("weight"),
                             (F.col("source_size") * MOST_REPEATS).alias("most"))
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    return sources.withColumn("level", left / sharing).withColumn(
        "target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))).drop(
        "level", "most")


def plan_mix(sizes: DataFrame, block_words: int = BLOCK_WORDS, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Rows of ``sizes`` (source, size and further columns) with their place in the source's blocks.

    Adds source_no, source_size, target, blocks (of the source), slots
    (blocks of it that the mix takes) and start (the place of the
    document's first word in its source). A null source is a source of
    its own. ``sizes`` is read more than once: pass settled rows.
    """
    targets = settle(source_targets(sizes, weights))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    named = sizes.withColumnRenamed("source", "_source")
    joined = named.join(targets, named["_source"].eqNullSafe(targets["source"])).drop("_source", "weight")
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0)
    return running_total(joined, "source_no", "size", "start").select(
        "*", blocks.cast("long").alias("blocks"), slots.cast("long").alias("slots"))


def slot_block(slot: Column) -> Column:
    """The block that a slot takes: a permutation of the source's block numbers, over and over.

    A prime step visits every block number unless it divides their count.
    It is applied in two halves, so that no product leaves the long range
    for sources of up to 2^45 blocks.
    """
    count = F.col("blocks")
    high, low = (F.when(count % STEPS[0] == 0, half(STEPS[1])).otherwise(half(STEPS[0]))
                 for half in (lambda step: step >> 16, lambda step: step & 0xFFFF))
    place = slot % count
    return (place * high % count * (1 << 16) + place * low + F.pmod(F.xxhash64("source_no"), count)) % count


def draw_slots(planned: DataFrame, output_shards: int = OUTPUT_SHARDS) -> DataFrame:
    """(source_no, slot, output_shard, block): every slot of the mix, the shard it was drawn for and the block it takes.

    Each slot of a source draws its shard on its own, so the source's
    counts over the shards are one multinomial draw whose sum is exact.
    The slots of a large source are laid out by many tasks.
    """
    sources = settle(planned.groupBy("source_no").agg(F.first("blocks").alias("blocks"), F.first("slots").alias("slots"))
                     .where("slots > 0"))
    tasks = max(1, -(-(sources.agg(F.sum("slots")).first()[0] or 0) // SLOTS_PER_TASK))
    runs = sources.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_PER_RUN))))
    first = F.col("run") * SLOTS_PER_RUN
    slots = runs.repartition(tasks, "source_no", "run").withColumn(
        "slot", F.explode(F.sequence(first, F.least(first + SLOTS_PER_RUN, F.col("slots")) - 1)))
    return slots.select("source_no", "slot",
                        F.pmod(F.xxhash64("source_no", "slot"), F.lit(output_shards)).cast("int").alias("output_shard"),
                        slot_block(F.col("slot")).alias("block"))


def block_numbers(block_words: int) -> Column:
    """The blocks that hold words of a document; none for an empty one."""
    last = F.col("start") + F.col("size") - 1
    return F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))).otherwise(
        F.array().cast("array<bigint>"))


def words_in_block(block: Column, block_words: int) -> Column:
    return F.least(F.col("start") + F.col("size"), (block + 1) * block_words) - F.greatest(
        F.col("start"), block * block_words)


def mix_pieces(planned: DataFrame, output_shards: int = OUTPUT_SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: one row for each piece of a document in each slot that takes its block.

    Slots and documents meet by source and block number. Adds block, slot
    (of the source), output_shard, first_word (of the piece in its
    document, from 0) and n_words. ``planned`` is read twice: pass settled
    rows.
    """
    pieces = planned.withColumn("block", F.explode(block_numbers(block_words)))
    slots = draw_slots(planned, output_shards).hint("merge")  # both sides grow with the documents: never broadcast one
    return pieces.join(slots, ["source_no", "block"]).select(
        *planned.columns, "block", "slot", "output_shard",
        (F.greatest(F.col("block") * block_words, F.col("start")) - F.col("start")).alias("first_word"),
        words_in_block(F.col("block"), block_words).alias("n_words"))


def count_taken(planned: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All rows of ``planned`` with ``taken``: the words of them in the mix, repeats counted, at most MOST_REPEATS times each.

    Rows with words are told apart by their place in their source.
    ``planned`` is read three times: pass settled rows.
    """
    taken = mix_pieces(planned, block_words=block_words).groupBy(
        F.col("source_no").alias("_source_no"), F.col("start").alias("_start")).agg(F.sum("n_words").alias("_taken"))
    same = (F.col("size") > 0) & (F.col("source_no") == F.col("_source_no")) & (F.col("start") == F.col("_start"))
    return planned.join(taken.hint("merge"), same, "left").select(*planned.columns, F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Whole documents in target proportions: each row as often as the mix takes its words.

    A fraction of a document counts as a chance to be taken once more,
    drawn by a hash, so the sources' words come near their targets. Rows
    without words are not part of a mix of words.
    """
    placed, row = number_rows(documents)
    number, copies, copy = F.col(row), free_name(placed, "_copies"), free_name(placed, "_copy")
    sizes = settle(placed.select(number.alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) / (1 << 20)
    taken = count_taken(settle(plan_mix(sizes))).where("size > 0").select(
        F.col("doc_id").alias(row), F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias(copies))
    return placed.join(taken.where(F.col(copies) > 0), row).withColumn(
        copy, F.explode(F.sequence(F.lit(1), copies))).select(*(F.col(f"`{name}`") for name in documents.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's size and target."""
    sizes = settle(spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")))
    return count_taken(settle(plan_mix(sizes))).select("doc_id", "size", "source_size", "target", "taken", "source")
