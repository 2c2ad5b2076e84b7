"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns many places on a ring. A document's key is hashed to a place, and the
next shard clockwise takes it. A shard that is full passes further keys on, clockwise,
so counts are equal by construction while most keys stay where the ring put them.

Only the number of keys per arc of the ring matters for who passes what on. That is a
small table of fixed size; one fold over two turns of the ring settles it. Each
document then finds its shard and its slot there by arithmetic from its rank in its
arc, so no shard or group of copies is ever gathered or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cornerman.llm.stages import written

# Places on the ring; keys are hashed to them.
RING = 1 << 16
# Places owned by each shard.
REPLICAS = 64


def _ring(spark: SparkSession, shards: int, replicas: int) -> DataFrame:
    """Each place on the ring with its `arc`, numbered clockwise, and the shard that owns it."""
    owned = (spark.range(shards * replicas)
             .select((F.col("id") % shards).cast("int").alias("shard"),
                     F.pmod(F.xxhash64(F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(RING)).alias("place"))
             .groupBy("place").agg(F.min("shard").alias("shard"))
             .withColumn("arc", F.row_number().over(Window.orderBy("place")).cast("int")))
    # Walked against the clock, the last owner seen is the next one clockwise.
    ahead = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    return (spark.range(RING).withColumnRenamed("id", "place")
            .join(owned.select("place", F.struct("arc", "shard").alias("owner")), "place", "left")
            .withColumn("owner", F.coalesce(F.last("owner", ignorenulls=True).over(ahead), F.min("owner").over(Window.partitionBy())))
            .select("place", "owner.arc", "owner.shard"))


def _passed_on(arcs: DataFrame, shards: int) -> DataFrame:
    """One row: `taken`, an array saying which shard takes which passed-on keys into which slots.

    Passed-on keys are numbered clockwise. They wait in that order while the ring is
    walked twice, and every shard takes as many as it has room for when its arc comes.
    """
    take = "least(s.waiting + a.passed, element_at(s.room, a.shard + 1))"
    step = f"""(s, a) -> named_struct(
        'waiting', s.waiting + a.passed - {take},
        'placed', s.placed + {take},
        'room', transform(s.room, (r, i) -> r - if(i = a.shard, {take}, 0L)),
        'taken', if({take} > 0, array_append(s.taken, named_struct('shard', a.shard, 'from', s.placed,
            'until', s.placed + {take}, 'slot', element_at(s.size, a.shard + 1) - element_at(s.room, a.shard + 1))), s.taken),
        'size', s.size)"""
    start = """named_struct('waiting', 0L, 'placed', 0L, 'room', room,
        'taken', cast(array() as array<struct<shard:int,from:bigint,until:bigint,slot:bigint>>), 'size', size)"""
    room = (arcs.groupBy("shard").agg(F.min("capacity").alias("size"), (F.min("capacity") - F.sum("kept")).alias("room")))
    turn = arcs.agg(F.array_sort(F.collect_list(F.struct("arc", "shard", "passed"))).alias("turn"))
    rooms = (arcs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(room, "shard", "left")
             .agg(F.array_sort(F.collect_list(F.struct("shard", "size", "room"))).alias("all"))
             .select(F.expr("transform(all, x -> coalesce(x.size, 0L))").alias("size"),
                     F.expr("transform(all, x -> coalesce(x.room, 0L))").alias("room")))
    twice = "concat(turn, transform(turn, x -> named_struct('arc', x.arc, 'shard', x.shard, 'passed', 0L)))"
    return turn.join(F.broadcast(rooms)).select(F.expr(f"aggregate({twice}, {start}, {step}, s -> s.taken)").alias("taken"))


def shard_evenly(docs: DataFrame, key: Column, order: list[str], shards: int, replicas: int = REPLICAS) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard) to every row.

    Row counts of shards differ by one at most. Rows with equal keys share a shard as
    long as it has room. `order` ranks rows with equal keys; rows equal in all of it are
    interchangeable. A null key is a key like any other. Carry only narrow columns: rows
    are sorted by range and written once.
    """
    spark = docs.sparkSession
    columns = docs.columns
    ring = _ring(spark, shards, replicas)
    placed = docs.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(RING)))
    # The ring has a fixed number of rows.
    placed = (placed.join(F.broadcast(ring.select(F.col("place").alias("_place"), F.col("arc").alias("_arc"))), "_place")
              .withColumn("_key", F.xxhash64(key)))
    ranked = ["_arc", "_key", *order]
    ranked_rows = written(placed.repartitionByRange(*ranked).sortWithinPartitions(*ranked)
                          .select(*columns, "_arc", F.monotonically_increasing_id().alias("_row")), "shards")
    # Row numbers are gapless within a partition; partitions hold consecutive ranges.
    part = F.shiftright("_row", 33).alias("_part")
    runs = ranked_rows.groupBy("_arc", part).agg(F.count("*").alias("rows"), F.min("_row").alias("first"))
    runs = written(runs, "shard-runs")
    total = runs.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("total"))
    owners = ring.groupBy("arc").agg(F.min("shard").alias("shard"))
    before = Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    arcs = (owners.join(runs.groupBy(F.col("_arc").alias("arc")).agg(F.sum("rows").alias("rows")), "arc", "left")
            .fillna(0, ["rows"]).join(F.broadcast(total))
            .withColumn("capacity", F.floor(F.col("total") / shards) + (F.col("shard") < F.col("total") % shards).cast("long"))
            .withColumn("own_slot", F.coalesce(F.sum("rows").over(before), F.lit(0)))
            .withColumn("kept", F.greatest(F.lit(0), F.least("rows", F.col("capacity") - F.col("own_slot"))))
            .withColumn("passed", F.col("rows") - F.col("kept")))
    earlier = Window.orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    arcs = written(arcs.withColumn("passed_before", F.coalesce(F.sum("passed").over(earlier), F.lit(0))), "shard-arcs")
    # Of the passed-on keys, an arc needs the part that began on it.
    offers = (arcs.join(F.broadcast(_passed_on(arcs, shards)))
              .withColumn("taken", F.expr("filter(taken, t -> t.until > passed_before AND t.from < passed_before + passed)")))
    in_arc = Window.partitionBy("_arc").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.withColumn("offset", F.coalesce(F.sum("rows").over(in_arc), F.lit(0)) - F.col("first"))
            .join(offers.select(F.col("arc").alias("_arc"), "shard", "own_slot", "kept", "passed_before", "taken"), "_arc")
            .select("_arc", "_part", F.struct("offset", "shard", "own_slot", "kept", "passed_before", "taken").alias("_run")))
    # A run is an arc within a partition: there are fewer than arcs and partitions together.
    found = (ranked_rows.withColumn("_part", part).join(F.broadcast(runs), ["_arc", "_part"])
             .withColumn("_rank", F.col("_row") + F.col("_run.offset"))
             .withColumn("_nth", F.col("_rank") - F.col("_run.kept") + F.col("_run.passed_before"))
             .withColumn("_taken", F.expr("get(filter(_run.taken, t -> t.from <= _nth AND _nth < t.until), 0)")))
    stays = F.col("_rank") < F.col("_run.kept")
    return found.select(*columns,
                        F.when(stays, F.col("_run.shard")).otherwise(F.col("_taken.shard")).alias("shard"),
                        F.when(stays, F.col("_run.own_slot") + F.col("_rank"))
                        .otherwise(F.col("_taken.slot") + F.col("_nth") - F.col("_taken.from")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 40, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents to shards of equal counts; equal texts stay together while there is room.

    Returns the id, `size` (UTF-8 bytes of the text plus 16; a null text has none),
    `text_crc32`, `law` ('rows': counts differ by one at most), `shard`, `slot` and
    `grown_shard`, which is null because equal counts need rows to move when shards are added.
    """
    texts = F.coalesce(F.col(text).cast("string"), F.lit(""))
    narrow = docs.select(F.col(id), (F.octet_length(texts) + 16).cast("long").alias("size"),
                         F.crc32(texts).alias("text_crc32"), F.xxhash64(F.col(text).cast("string")).alias("text_key"))
    dealt = shard_evenly(narrow, F.col("text_key"), [id, "size", "text_crc32"], shards)
    return dealt.select(id, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
