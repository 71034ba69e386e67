"""Mix sources to target weights, with exact quotas for every output shard.

Documents of a source are dealt by a hash into ``BLOCKS`` blocks and ordered
by it.  A source's target is met by whole passes over its documents and one
partial pass that ends at a value of the hash, so a document's number of
copies follows from one row of facts about its source.

The blocks that the mix takes are dealt to the output shards by a splitting
tree: at each node the quotas of all sources are halved by a draw from the
multivariate hypergeometric distribution, as if all blocks had been shuffled
and cut, and a shard then takes its quota of each source's blocks.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.words import WORD_PATTERN
from farebox.session import run_folder

#: Copies of one document that a mix may hold.
MOST_COPIES = 3
#: Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
#: Blocks of a source in each pass; a power of two.
BLOCKS = 256
#: Finer slices of the hash, to find where a partial pass ends; a power of two.
SLICES = 4096
#: Tasks among which a source's documents are dealt where each meets its source's plan.
SALTS = 64
#: Halvings of the blocks: the mix has 2 to the power of this shards.
LEVELS = 4


def _key(row: str = "") -> Column:
    """A document's place in its source's order, 63 bits; equal rows have equal places."""
    return F.shiftrightunsigned(F.xxhash64(F.col(f"{row}doc_id"), F.col(f"{row}text")), 1)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share all words among the sources by weight, none above ``MOST_COPIES`` times its size.

    ``sizes`` has ``source`` and ``size``; sources are ordered by code point,
    null last.  What a full source can't take goes to the others by weight.
    The result has one row a source: source, source_size, target.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())  # one row a source from here on
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(everything) - 1) % len(WEIGHTS) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = MOST_COPIES * F.col("source_size")
    # Sources fill up in order of limit / weight; each sees the level at which the rest would share.
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    sharing = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", left / sharing)
    open_level = F.when(limit > F.col("weight") * F.col("level"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(all_rows)
    target = F.least(limit.cast("double"), F.coalesce(F.col("weight") * level, limit.cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def _kept(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """The same few rows read back from ``folder``, so that later steps don't plan and compute them again."""
    rows.write.parquet(posixpath.join(folder, name))
    return rows.sparkSession.read.parquet(posixpath.join(folder, name))


def _partial_passes(sizes: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Per source: whole passes, the hash up to which one more pass goes, and one more document.

    The pass stops before it exceeds the target.  The document whose size is
    nearest to the words still missing is added if that helps.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", whole).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    width = 63 - (SLICES.bit_length() - 1)
    sliced = sizes.withColumn("slice", F.shiftright("key", width))
    running = Window.partitionBy("source").orderBy("slice")  # SLICES rows a source at most
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")).withColumn("up_to", F.sum("words").over(running))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    ends = (
        slices.alias("s").join(plan.alias("p"), same("s", "p"))
        .where(F.col("up_to") > F.col("rest"))
        .groupBy("p.source").agg(F.min_by(F.struct("slice", (F.col("up_to") - F.col("words")).alias("before")), "slice").alias("end"))
        .select("source", "end.*")
    )
    plan = _kept(plan.alias("p").join(ends.alias("e"), same("p", "e"), "left").select("p.*", "slice", "before"), folder, "slices")
    # Inside the slice where the pass ends, documents are taken one by one.
    inside = sliced.alias("d").join(plan.alias("p"), same("d", "p") & (F.col("d.slice") == F.col("p.slice")))
    inside = inside.select("d.source", "key", "size", "before", "rest")
    one_by_one = Window.partitionBy("source").orderBy("key")
    taken = (
        inside.withColumn("up_to", F.col("before") + F.sum("size").over(one_by_one))
        .where(F.col("up_to") <= F.col("rest"))
        .groupBy("source").agg(F.max("key").alias("last"), F.max("up_to").alias("reached"))
    )
    start = F.shiftleft(F.col("slice"), width) - 1
    plan = plan.alias("p").join(taken.alias("t"), same("p", "t"), "left").select(
        "p.source", "source_size", "target", "passes",
        F.when(F.col("slice").isNull(), F.lit(2**63 - 1)).otherwise(F.coalesce("last", start)).alias("last"),
        F.when(F.col("slice").isNull(), F.lit(0.0)).otherwise(F.col("rest") - F.coalesce("reached", "before")).alias("gap"),
    )
    plan = _kept(plan, folder, "passes")
    away = F.abs(F.col("size") - F.col("gap"))
    # Each source's plan is repeated for every salt, so one large source doesn't fill a single task.
    salted = plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    nearest = F.min(F.struct(away.alias("away"), F.col("key").alias("key"))).alias("nearest")
    spare = (
        sizes.withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).alias("d")
        .join(salted.alias("p"), same("d", "p") & (F.col("d.salt") == F.col("p.salt")))
        .where((F.col("key") > F.col("last")) & (away < F.col("gap")))
        .groupBy("d.source", "d.salt").agg(nearest)
        .groupBy("source").agg(F.min("nearest")["key"].alias("extra"))
    )
    return plan.alias("p").join(spare.alias("x"), same("p", "x"), "left").select("p.source", "source_size", "target", "passes", "last", "extra")


def _drawn(marked: Column, total: Column, draws: Column, chance: Column) -> Column:
    """How many of ``marked`` items are among ``draws`` of ``total``, by inversion at ``chance``.

    The rarer kind is counted, so its number can be 0, and the probabilities
    follow from that of 0 by their ratios.
    """
    few = marked <= total - draws
    kind = F.when(few, marked).otherwise(total - marked)
    none = F.aggregate(
        F.sequence(F.lit(0), kind), F.lit(1.0), lambda p, i: F.when(i < kind, p * (total - draws - i) / F.greatest(total - i, F.lit(1))).otherwise(p)
    )
    state = lambda p, up_to, k: F.struct(p.alias("p"), up_to.alias("up_to"), k.alias("k"))

    def step(s: Column, i: Column) -> Column:
        next_p = s["p"] * (kind - s["k"]) * (draws - s["k"]) / F.greatest((s["k"] + 1) * (total - kind - draws + s["k"] + 1), F.lit(1))
        done = (s["up_to"] >= chance) | (s["k"] >= F.least(kind, draws))
        return F.when(done, s).otherwise(state(next_p, s["up_to"] + next_p, s["k"] + 1))

    found = F.aggregate(F.sequence(F.lit(0), kind), state(none, none, F.lit(0)), step, lambda s: s["k"])
    return F.when(few, found).otherwise(draws - found)


def split_quotas(quotas: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """Deal each row's ``quotas`` (an array of block counts) to 2**levels shards.

    Every shard gets as many blocks, to within one a level, and the quotas of
    all shards add up exactly.  Returns shard and quotas.
    """
    nodes = quotas.select(F.lit(0).alias("shard"), "quotas")
    zero, none = F.lit(0), F.array().cast("array<int>")
    for level in range(levels):
        total = F.aggregate("quotas", zero, lambda a, x: a + x)
        state = lambda total, draws, left: F.struct(total.alias("total"), draws.alias("draws"), left.alias("left"))

        def deal(s: Column, item: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"), item["place"]), F.lit(2**52)) / F.lit(float(2**52))
            drawn = F.transform(F.array(s), lambda t: _drawn(item["quota"], t["total"], t["draws"], chance).cast("int"))[0]
            return F.transform(F.array(drawn), lambda k: state(s["total"] - item["quota"], s["draws"] - k, F.concat(s["left"], F.array(k))))[0]

        items = F.transform("quotas", lambda x, i: F.struct(x.alias("quota"), i.alias("place")))
        left = F.aggregate(items, state(total, F.floor(total / 2).cast("int"), none), deal, lambda s: s["left"])
        halves = nodes.withColumn("left", left).withColumn("right", F.zip_with("quotas", "left", lambda a, b: a - b))
        nodes = halves.select(F.posexplode(F.array("left", "right")).alias("side", "quotas"), "shard").select((F.col("shard") * 2 + F.col("side")).alias("shard"), "quotas")
    return nodes


def _deal_blocks(plan: DataFrame, levels: int) -> DataFrame:
    """Add ``shards``: for each pass over a source, the shard of each of its blocks."""
    width = 63 - (BLOCKS.bit_length() - 1)
    used = F.when(F.col("last") < 0, 0).otherwise(F.shiftright("last", width) + 1)  # the one document more joins the last block
    used = F.greatest(used, F.col("extra").isNotNull().cast("int")).cast("int")
    quota = F.transform(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1)), lambda e: F.when(e < F.col("passes"), BLOCKS).when(e == F.col("passes"), used).otherwise(0))
    rows = plan.select("*", F.posexplode(quota).alias("pass", "quota"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last(), "pass")) - 1
    rows = rows.select("source", "pass", "quota", place.alias("place"))
    tree = rows.agg(F.array_sort(F.collect_list(F.struct("place", "quota"))).alias("all")).select(F.col("all.quota").alias("quotas"))
    dealt = split_quotas(tree, levels).select("shard", F.posexplode("quotas").alias("place", "blocks"))
    dealt = dealt.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("shard", "blocks"))).alias("dealt"))
    blocks = F.flatten(F.transform("dealt", lambda x: F.array_repeat(x["shard"], x["blocks"])))
    shards = rows.join(dealt, "place").groupBy("source").agg(F.array_sort(F.collect_list(F.struct(F.col("pass"), blocks.alias("blocks")))).alias("by_pass"))
    return plan.alias("p").join(shards.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))).select("p.*", F.col("by_pass.blocks").alias("shards"))


def plan_mix(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """One row a source: its size, target and how its documents are taken."""
    folder = run_folder(docs.sparkSession, "mixing", "plan")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    docs.select("source", _key().alias("key"), size.alias("size")).write.parquet(posixpath.join(folder, "sizes"))
    sizes = docs.sparkSession.read.parquet(posixpath.join(folder, "sizes"))
    targets = _kept(source_targets(sizes), folder, "targets")
    plan = _kept(_partial_passes(sizes, targets, folder), folder, "plan")
    return _kept(_deal_blocks(plan, levels), folder, "sources")


def _planned(docs: DataFrame, levels: int) -> DataFrame:
    """Every row of ``docs`` as ``row``, its source's plan and its ``shards``, one a copy."""
    rows = docs.select(F.struct("*").alias("row"))
    plan = plan_mix(docs, levels).alias("plan")
    key, block = F.col("key"), F.shiftright("key", 63 - (BLOCKS.bit_length() - 1)).cast("int")
    copies = (F.col("passes") + ((key <= F.col("last")) | F.coalesce(key == F.col("extra"), F.lit(False))).cast("int")).cast("int")
    # The one document more comes from a later block than the pass used: it goes to the last one.
    shard = lambda blocks: blocks[F.least(block, F.size(blocks) - 1)]
    return (
        rows.join(plan, F.col("row.source").eqNullSafe(F.col("plan.source")))
        .withColumn("key", _key("row."))
        .withColumn("copies", F.least(copies, F.lit(MOST_COPIES)))
        .withColumn("mixed", F.transform(F.slice("plan.shards", F.lit(1), F.col("copies")), shard))
    )


def mix(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, shard by shard.

    Needs doc_id, text and source, and returns the columns of ``docs``.  A
    null source is a source of its own, the last in order.  Texts are never
    cut, so a source of few documents meets its target only to within half a
    document.  A null or empty text has no words and counts nothing.  Equal
    rows are taken alike.  An empty table gives an empty mix.  Rows are
    ordered by shard and at random within it, and reruns give the same mix.
    """
    copies = _planned(docs, levels).select("row", "key", F.posexplode("mixed").alias("copy", "shard"))
    order = F.xxhash64("key", "copy")
    tasks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = copies.select("row", "shard", order.alias("order")).repartitionByRange(tasks, "shard", "order").sortWithinPartitions("shard", "order")
    return ordered.select("row.*")


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources takes of each document.

    Returns doc_id, size (words), source_size, target (both of its source),
    taken (words the mix takes, repeats counted) and shards, one a copy.
    """
    planned = _planned(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text"), LEVELS)
    size = F.coalesce(F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return planned.select("row.doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), F.col("mixed").alias("shards"))
