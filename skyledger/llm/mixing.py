"""Mix the sources of a corpus to target weights.

Each source's words are laid end to end and cut into blocks of fixed length. The
mix is a sequence of output shards with a fixed number of slots; every shard
draws how many slots each source gets, and the n-th slot of a source takes the
block that the source's own pseudorandom permutation puts at n. Running through
all blocks once before any repeats keeps every document within
``max_repeats`` times its size.

The mix is stored as an index: which words of which document stand where in which shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import new_run_dir, shuffle_partitions, work_root

WORD = r"[^\x20\x09-\x0D]+"
_MIX_ROUNDS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """Add ``target`` to (source, source_size): the words the mix takes from each source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words. A target stops at ``max_repeats`` times its
    source's size; what is left over goes to the others by weight until none is
    above. ``sizes`` has a row per source."""
    # With sources sorted by how soon they fill up (size / weight), the capped ones are a prefix.
    everyone = Window.partitionBy(F.lit(0))
    named = everyone.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    filling = everyone.orderBy("fill", "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("place", F.row_number().over(named) - 1)
        .withColumn("weight", turn)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everyone) * F.lit(share))
        .withColumn("capped_before", F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("capped_before")) / F.col("weight_left"))
        .withColumn("open", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "place", "level"))).over(everyone))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("open.level"), F.lit(float("inf"))) * F.col("weight"))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def _permuted(n: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0..size-1 puts ``n`` (swap-or-not shuffle)."""
    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - x, size)
        return F.when(F.xxhash64(key, step, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MIX_ROUNDS)), n, swap)


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 64, shard_slots: int = 4096, seed: int = 17, path: str | None = None) -> DataFrame:
    """One row per document: id, ``source``, ``size`` in words, its source's ``source_size``
    and ``target``, and ``taken``, the words the mix takes from it, repeats counted.

    The mix itself is written to ``path``, by default a new folder under the shared work
    folder, as runs of words in order: ``shard``, ``turn`` (sorts the blocks of a
    shard), ``at`` (sorts the runs of a block), id, ``first_word`` (from 0) and ``words``.

    A null or empty text has no words and takes none; a null source is a source of
    its own; an empty table gives no rows. The draw depends on ``seed`` and the
    rows alone, so a rerun takes the same words."""
    words = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size"))
    # A source may hold most documents: its words are laid out cell by cell, and
    # only the cells' sums are added up per source.
    cells = max(1, sized.sparkSession.sparkContext.defaultParallelism,
                docs.select(id_column).count() // 20_000)
    work_root(sized.sparkSession)  # makes sure a shared checkpoint folder is set
    sized = sized.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(cells))).checkpoint()  # texts are read once
    sums = sized.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    by_source = Window.partitionBy("source")
    sums = sums.withColumn(
        "cell_start", F.coalesce(F.sum("cell_size").over(
            by_source.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    targets = source_targets(sums.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, share, max_repeats)
    targets = targets.withColumn("blocks", F.ceil(F.col("source_size") / block_words))

    within = Window.partitionBy("source", "cell").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("in_cell", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
        .join(sums.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.cell") == F.col("c.cell")))
        .select("d.id", "d.source", "d.size", (F.col("cell_start") + F.col("in_cell")).alias("start"))
    )

    # Spark takes the blocks for as small as the few rows they are expanded from: never broadcast them.
    taken_blocks = _draw(targets, block_words, shard_slots, max_repeats, seed)
    spans = placed.where("size > 0").select(
        "id", "source", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"),
    )
    low = F.greatest("start", F.col("s.block") * block_words)
    high = F.least(F.col("start") + F.col("size"), (F.col("s.block") + 1) * block_words)
    mix = (
        spans.alias("s").join(taken_blocks.hint("merge").alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")) & (F.col("s.block") == F.col("t.block")))
        .select(F.explode("places").alias("place"), low.alias("at"), F.col("s.id").alias("id"), (low - F.col("start")).alias("first_word"), (high - low).alias("words"))
        .select("place.shard", "place.turn", "at", "id", "first_word", "words")
    )
    path = path or new_run_dir(docs.sparkSession, "source_mix")
    mix.repartition("shard").sortWithinPartitions("shard", "turn", "at").withColumnRenamed("id", id_column).write.parquet(path)
    taken = docs.sparkSession.read.schema(mix.withColumnRenamed("id", id_column).schema).parquet(path)
    taken = taken.groupBy(F.col(id_column).alias("id")).agg(F.sum("words").alias("taken"))
    return (
        placed.alias("p")
        .join(targets.alias("g"), F.col("p.source").eqNullSafe(F.col("g.source")))
        .join(taken.alias("k"), F.col("p.id").eqNullSafe(F.col("k.id")), "left")
        .select(F.col("p.id").alias(id_column), F.col("p.source").alias("source"), "size", "source_size", "target",
                F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def _draw(targets: DataFrame, block_words: int, shard_slots: int, max_repeats: int, seed: int) -> DataFrame:
    """How often and where the mix takes each block: (source, block, times, places).

    A shard of ``shard_slots`` slots gives each source the whole part of its
    expected number and draws the rest of the slots from a multinomial over the
    fractional parts, so totals stay near the targets. The parts need not add up to
    a whole number: shards take turns in rounding up, so that all together draw it.
    Slots drawn for a source that has used up its repeats go to sources that were
    drawn short, so every slot is filled."""
    everyone = Window.partitionBy(F.lit(0))
    order = everyone.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    upto_here = order.rowsBetween(Window.unboundedPreceding, 0)
    limit = F.col("blocks") * max_repeats
    plan = (
        targets.withColumn("slots", F.col("target") / F.col("source_size") * F.col("blocks"))
        .where("source_size > 0")
        .withColumn("nth", F.row_number().over(order))
        .withColumn("shards", F.greatest(F.ceil(F.sum("slots").over(everyone) / shard_slots), F.lit(1)))
        .withColumn("each", F.col("slots") / F.col("shards"))
        .withColumn("whole", F.floor("each"))
        .withColumn("part", F.col("each") - F.col("whole"))
        .withColumn("upto", F.sum("part").over(upto_here))
        .withColumn("parts", F.sum("part").over(everyone))
    )
    shards = plan.withColumn("shard", F.explode(F.sequence(F.lit(1), F.col("shards"))))
    # Draw d of a shard falls on the source whose stretch of the fractional parts holds it.
    upto_shard = lambda shard: F.round(shard * F.col("parts")).cast("long")
    drawn = (upto_shard(F.col("shard")) - upto_shard(F.col("shard") - 1)).cast("int")
    draws = F.sequence(F.lit(1), drawn)
    point = lambda d: (F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), d), F.lit(1 << 30)) / float(1 << 30)) * F.col("parts")
    hit = lambda d: (point(d) < F.col("upto")) & (point(d) >= F.col("upto") - F.col("part"))
    extra = F.when(drawn >= 1, F.size(F.filter(draws, hit))).otherwise(0)
    upto_now = Window.partitionBy("nth").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    work_root(targets.sparkSession)  # makes sure a shared checkpoint folder is set
    counts = (
        shards.withColumn("count", F.col("whole") + extra).withColumn("end", F.sum("count").over(upto_now))
        .select("nth", "source", "blocks", "slots", "shard", (F.col("end") - F.col("count")).alias("first"), "end").checkpoint()
    )

    totals = (
        counts.groupBy("nth", "source", "blocks", "slots").agg(F.max("end").alias("got"))
        .withColumn("over", F.greatest(F.col("got") - limit, F.lit(0)))
        .withColumn("short", F.greatest(F.least(F.ceil("slots"), limit) - F.col("got"), F.lit(0)))
        .withColumn("over_from", F.sum("over").over(upto_here) - F.col("over"))
        .withColumn("short_from", F.sum("short").over(upto_here) - F.col("short"))
    )
    numbers = lambda low, high: F.explode(F.sequence(low, high - 1))
    spare = (
        counts.where(F.col("end") > F.greatest("first", limit))
        .select("nth", "shard", limit.alias("limit"), numbers(F.greatest("first", limit), F.col("end")).alias("slot"))
        .join(totals.select("nth", "over_from"), "nth").select("shard", (F.col("over_from") + F.col("slot") - F.col("limit")).alias("k"))
    )
    filled = (
        totals.where("short > 0").withColumn("k", numbers(F.col("short_from"), F.col("short_from") + F.col("short"))).join(spare, "k")
        .select("source", "blocks", "shard", (F.col("got") + F.col("k") - F.col("short_from")).alias("slot"))
    )
    # A few rows per source and shard stand for all slots: spread them before they are expanded.
    within = counts.where(F.least("end", limit) > F.col("first")).repartition(shuffle_partitions(targets.sparkSession), "source", "shard")
    slots = within.select("source", "blocks", "shard", numbers(F.col("first"), F.least("end", limit)).alias("slot")).unionByName(filled)
    key = F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.floor(F.col("slot") / F.col("blocks")))
    place = F.struct("shard", F.xxhash64(F.lit(seed), "source", "shard", "slot").alias("turn"))
    return (
        slots.select("source", _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key).alias("block"), place.alias("place"))
        .groupBy("source", "block").agg(F.count(F.lit(1)).alias("times"), F.collect_list("place").alias("places"))
    )
