"""Moving a sharded table to new shards while copying as few bytes as possible.

The documents lie in shards chosen by a hash of their text.  For a new number of
shards with equal capacities, a minimum-cost flow between old and new shards says how
many bytes go where: staying costs nothing, moving costs one for each byte.  Each old
shard is an ordered line of blocks of texts, and the flow cuts that line into
stretches, one for each destination.  Only stretches that leave their shard are copied.
A text whose copies fill a good part of a shard can't be cut, so such texts are placed
first, and the flow fills the room that they leave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from buildscope.llm.corpus import read_corpus, stored, text_key
from buildscope.session import new_work_dir

OLD_SHARDS = 6
NEW_SHARDS = 8
#: Texts in a block, on average; a task orders one block at a time.
BLOCK_TEXTS = 10_000
#: Texts with more than this part of a shard, all copies together, are placed one by one.
LARGE_PART = 0.01
#: Text bytes in a file of a shard, on average.
FILE_BYTES = 256 << 20


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, moving as few as possible.

    A minimum-cost flow by successive cheapest paths.  Keeping bytes in the shard
    with the same number is free, any other arc costs one for each byte.  The
    capacities must hold all sizes.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards are too small for the data")
    flow: dict[tuple[int, int], int] = {}
    left, room = list(sizes), list(capacities)

    def cost(i: int, j: int) -> int:
        return 0 if i == j else 1

    while any(left):
        # cheapest way from any old shard with bytes left to each shard, also
        # through taking back part of an earlier transfer
        old_cost = [0 if x else None for x in left]
        new_cost: list[int | None] = [None] * len(room)
        old_from: dict[int, int] = {}
        new_from: dict[int, int] = {}
        changed = True
        while changed:
            changed = False
            for i, base in enumerate(old_cost):
                for j in range(len(room)) if base is not None else ():
                    if new_cost[j] is None or base + cost(i, j) < new_cost[j]:
                        new_cost[j], new_from[j], changed = base + cost(i, j), i, True
            for (i, j), amount in flow.items():
                if amount and new_cost[j] is not None and (
                        old_cost[i] is None or new_cost[j] - cost(i, j) < old_cost[i]):
                    old_cost[i], old_from[i], changed = new_cost[j] - cost(i, j), j, True
        end = min((j for j in range(len(room)) if room[j]), key=lambda j: new_cost[j])
        path, j = [], end
        while True:
            i = new_from[j]
            path.append((i, j, 1))
            if i not in old_from:
                break
            j = old_from[i]
            path.append((i, j, -1))
        amount = min([left[i], room[end], *(flow[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] = flow.get((a, b), 0) + sign * amount
        left[i] -= amount
        room[end] -= amount
    return {arc: amount for arc, amount in flow.items() if amount}


def place_large(texts: list[tuple[int, int]], total: int, new_shards: int) -> list[int]:
    """New shard of each of ``texts(old_shard, bytes)``, which are in falling order of bytes.

    A text stays in its shard if that doesn't make it larger than the others must be,
    else it goes to the emptiest one.
    """
    level, shards = total / new_shards, new_shards
    for _, size in texts:  # a text larger than an even share has a shard of its own
        if size <= level or shards == 1:
            break
        total, shards = total - size, shards - 1
        level = total / shards
    loads, places = [0] * new_shards, []
    for old, size in texts:
        stays = old < new_shards and loads[old] + size <= max(level, size)
        places.append(old if stays else loads.index(min(loads)))
        loads[places[-1]] += size
    return places


def rooms_left(loads: list[int], rest: int) -> list[int]:
    """Bytes that each shard takes of ``rest``, so that the smallest ones end up equal."""
    order = sorted(range(len(loads)), key=lambda j: loads[j])
    while True:
        level, over = divmod(rest + sum(loads[j] for j in order), len(order))
        if level >= loads[order[-1]]:
            break
        order.pop()
    rooms = [0] * len(loads)
    for i, j in enumerate(sorted(order)):
        rooms[j] = level - loads[j] + (i < over)
    return rooms


def document_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text counts as one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def plan_shards(docs: DataFrame, old_shards: int = OLD_SHARDS, new_shards: int = NEW_SHARDS) -> DataFrame:
    """Old and new shard of every distinct text: text_key, old_shard, shard, bytes (of all its copies).

    Equal texts always share a shard.  The new shards' sizes differ by about one
    text.  If the copies of a single text fill more than an even share, they have a
    shard of their own, and the others' sizes are even.
    """
    texts = stored(docs.select(text_key(F.col("text")).alias("text_key"),
                               document_size(F.col("text")).alias("size"))
                   .groupBy("text_key").agg(F.sum("size").alias("bytes"))
                   .withColumn("old_shard", F.pmod(F.xxhash64("text_key"), F.lit(old_shards)).cast("int")),
                   "texts")
    sizes = {r[0]: (r[1], r[2]) for r in texts.groupBy("old_shard").agg(
        F.sum("bytes"), F.count(F.lit(1))).collect()}  # one row for each old shard
    total = sum(x[0] for x in sizes.values())
    least = int(total / new_shards * LARGE_PART)
    # at most new_shards / LARGE_PART rows
    large = texts.where(F.col("bytes") > least).orderBy(F.desc("bytes"), "text_key").collect()
    places = place_large([(r["old_shard"], r["bytes"]) for r in large], total, new_shards)
    left, loads = [sizes.get(i, (0, 0))[0] for i in range(old_shards)], [0] * new_shards
    for row, shard in zip(large, places):
        left[row["old_shard"]] -= row["bytes"]
        loads[shard] += row["bytes"]
    flow = cheapest_transfers(left, rooms_left(loads, sum(left)))
    stretches, begin = [], {}
    for (i, j), amount in sorted(flow.items(), key=lambda arc: (arc[0][0] != arc[0][1], arc[0])):
        stretches.append((i, j, begin.get(i, 0), begin.get(i, 0) + amount))
        begin[i] = begin.get(i, 0) + amount
    stretches = docs.sparkSession.createDataFrame(
        stretches, "old_shard int, shard int, begin long, end long")
    # large groups of copies come first in a shard's line, so that they stay and
    # the cuts fall between small texts
    parts = 1 + sum(x[1] for x in sizes.values()) // BLOCK_TEXTS
    lined = (texts.where(F.col("bytes") <= least).withColumn("rank", -F.floor(F.log2("bytes")))
             .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "text_key"), F.lit(parts))))
    block = ["old_shard", "rank", "part"]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ahead = lined.groupBy(*block).agg(F.sum("bytes").alias("b")).select(*block, F.coalesce(
        F.sum("b").over(before.partitionBy("old_shard").orderBy("rank", "part")), F.lit(0)).alias("ahead"))
    within = F.coalesce(F.sum("bytes").over(before.partitionBy(*block).orderBy("text_key")), F.lit(0))
    placed = lined.withColumn("within", within).join(ahead, block).withColumn(
        "at", F.col("ahead") + F.col("within"))
    flowed = placed.join(F.broadcast(stretches), (placed["old_shard"] == stretches["old_shard"])
                         & (F.col("at") >= F.col("begin")) & (F.col("at") < F.col("end"))).select(
        "text_key", placed["old_shard"], "shard", "bytes")
    return flowed.unionByName(docs.sparkSession.createDataFrame(
        [(r["text_key"], r["old_shard"], shard, r["bytes"]) for r, shard in zip(large, places)],
        "text_key binary, old_shard int, shard int, bytes long"))


def _laid_out(docs: DataFrame, plan: DataFrame, new_shards: int) -> DataFrame:
    """``docs`` with old_shard and shard, each partition holding rows of one shard only.

    ``plan`` is a stored result of ``plan_shards``.  Rows are spread over a shard's
    partitions, and ordered in them, by a hash of their place in the input, so copies of
    a text come apart.
    """
    largest = plan.groupBy("shard").agg(F.sum("bytes").alias("bytes")).agg(F.max("bytes")).first()[0]
    files = 1 + (largest or 0) // FILE_BYTES
    rest = [docs[c] for c in docs.columns if c.lower() not in ("old_shard", "shard")]
    rows = docs.select(F.struct(*rest).alias("row"), text_key(docs["text"]).alias("text_key"),
                       F.xxhash64(F.monotonically_increasing_id()).alias("number"))
    file = F.col("shard") * files + F.pmod("number", F.lit(files))
    return (rows.join(plan.drop("bytes"), "text_key").repartitionById(new_shards * files, file.cast("int"))
            .sortWithinPartitions("shard", "number").select("row.*", "old_shard", "shard"))


def reshard(docs: DataFrame, old_shards: int = OLD_SHARDS, new_shards: int = NEW_SHARDS) -> DataFrame:
    """``docs`` with the columns old_shard and shard, which replace any of those names.

    Every row is kept, with null texts counted as empty ones.  Written as it is, the
    result has files that each hold rows of one shard, in random order.  An empty
    table stays empty.
    """
    return _laid_out(docs, stored(plan_shards(docs, old_shards, new_shards), "shard-plan"), new_shards)


def rewrite_shards(docs: DataFrame, path: str, old_shards: int = OLD_SHARDS, new_shards: int = NEW_SHARDS,
                   untouched: bool = False) -> list[int]:
    """Write the new files of those shards that gain or lose rows, under ``path``.

    Each shard goes to a folder ``shard=<number>``.  Returns the numbers of the shards
    that change; all other shards' files can stay as they are.  With ``untouched``
    those are written too, for a table that doesn't lie in shards yet.
    """
    plan = stored(plan_shards(docs, old_shards, new_shards), "shard-plan")
    moved = plan.where("old_shard <> shard").select("old_shard", "shard").distinct().collect()
    affected = sorted({number for row in moved for number in row})  # at most one entry for each shard
    rows = _laid_out(docs, plan, new_shards).drop("old_shard")
    (rows if untouched else rows.where(F.col("shard").isin(affected))).write.partitionBy("shard").parquet(
        path, compression="zstd")
    return [number for number in affected if number < new_shards]


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """New shard of every document, sized evenly in bytes, and its place in it from 0.

    All of it is read back from the files written for the new shards.
    """
    path = new_work_dir(spark, "shards")
    rewrite_shards(read_corpus(spark, root, "documents").select("doc_id", "text"), path, untouched=True)
    rows = spark.read.schema("doc_id long, text string, shard int").parquet(path).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    ahead = rows.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("n")).select("file", F.coalesce(F.sum("n").over(
        Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("ahead"))
    return rows.select("doc_id", document_size(F.col("text")).alias("size"), F.crc32(F.coalesce(
        "text", F.lit("")).cast("binary")).alias("text_crc32"), "shard", "file", "row").join(ahead, "file").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("ahead") + F.col("row")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
