"""Put documents into shards of equal size that keep linked documents together.

Documents with equal texts are linked. Large groups of them are placed first,
whole wherever a shard has room. Balanced label propagation moves the others,
round by round, to the shard where most of their group lies, as far as that
shard has room. Groups that are still apart then, each as a whole, and documents
without links fill every shard up to the same size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplens.llm.frames import running_total, stored

#: A group larger than this share of a shard is placed on its own; there are at most shards / HEAVY of them.
HEAVY = 0.01


def _bucket(*columns: str):
    return F.shiftrightunsigned(F.xxhash64(*columns), 52)


def _place_heavy(groups: list[tuple], shards: int, room: float) -> tuple[list[tuple], list[int]]:
    """Place groups (group, size of a document, documents), largest first, into shards of ``room`` bytes.

    A group goes whole to the fullest shard that has room for it. If none has,
    it is split into as few parts as fit, the emptiest shards taking the most.
    Returns (group, ends, places), where places[i] is the shard of the group's
    documents from number ends[i - 1] up to ends[i], and the bytes in each shard.
    """
    loads, placed = [0] * shards, []
    for group, size, n in sorted(groups, key=lambda g: (-g[1] * g[2], g[0])):
        ends, places, done = [], [], 0
        while done < n:
            rest = (n - done) * size
            fitting = [s for s in range(shards) if loads[s] + rest <= room]
            shard = max(fitting, key=loads.__getitem__) if fitting else min(range(shards), key=loads.__getitem__)
            # A shard may be over by as much as a light group puts it over, if that saves a part.
            whole = loads[shard] + rest <= (1 + HEAVY) * room
            part = n - done if whole else min(n - done, max(1, int((room - loads[shard]) // size)))
            loads[shard] += part * size
            done += part
            ends.append(done)
            places.append(shard)
        placed.append((group, ends, places))
    return placed, loads


def _by_room(position: Column, total: int, free: list[float]) -> Column:
    """The shard for a position from 0 to ``total``, if every shard takes a stretch in proportion to its free room."""
    ends = [sum(free[:i + 1]) / (sum(free) or 1) * total for i in range(len(free))]
    return F.least(F.lit(len(free) - 1), F.size(F.filter(F.lit(ends), lambda end: end <= position)))


def propagate(pieces: DataFrame, loads: list[int], room: float, rounds: int) -> DataFrame:
    """Move pieces (group, home, shard, bytes) of groups to the shard that holds most of each group.

    A round joins every piece with its group's leading shard. Those elsewhere
    move there in a drawn order until the shard has reached ``room`` bytes.
    Ends when no piece moves. Returns the pieces with their last shard.
    """
    spark = pieces.sparkSession
    fixed = spark.createDataFrame(list(enumerate(loads)), "shard int, fixed long")  # one row per shard
    pieces = stored(pieces, "shard-pieces")
    for _ in range(rounds):
        votes = pieces.groupBy("group", "shard").agg(F.sum("bytes").alias("votes"))
        leads = votes.groupBy("group").agg(F.max_by("shard", F.struct("votes", F.xxhash64("group", "shard"))).alias("lead"))
        free = (fixed.join(pieces.groupBy("shard").agg(F.sum("bytes").alias("own")), "shard", "left")
                .select(F.col("shard").alias("lead"), (room - F.col("fixed") - F.coalesce("own", F.lit(0))).alias("free")))
        wanting = stored(pieces.join(leads, "group").withColumn("bucket", _bucket("group")), "shard-wishes")
        moving = wanting.where("shard <> lead")
        if moving.isEmpty():
            break
        moved = (running_total(moving, ["lead"], "bucket", ["group", "home"], "bytes", "ahead")
                 .join(F.broadcast(free), "lead")
                 .withColumn("shard", F.when(F.col("ahead") + F.col("bytes") <= F.col("free"), F.col("lead")).otherwise(F.col("shard"))))
        columns = ["group", "home", "shard", "bytes"]
        pieces = stored(moved.select(columns).unionAll(wanting.where("shard = lead").select(columns)), "shard-pieces")
    return pieces


def assign(docs: DataFrame, shards: int = 24, *, doc_id: str = "doc_id", text: str = "text", rounds: int = 5) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus 8, ``slot`` a row's place in its
    shard, from 0 without gaps. Shards differ by about a hundredth of their
    size, if no single document is larger. A group above that size is split
    only if no shard has room for it. Null and empty texts are equal.
    Repeated rows are rows of their own; an empty table gives no rows.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    sized = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(raw) + 8).cast("long").alias("size"),
        F.crc32(F.encode(raw, "UTF-8")).alias("text_crc32"), F.md5(raw).alias("group")), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    room = total / shards
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"), F.max("size").alias("each"), F.count("*").alias("n"))
    groups = stored(groups.where((F.col("n") > 1) | (F.col("bytes") > HEAVY * room)).withColumn(
        "heavy", F.col("bytes") > HEAVY * room), "shard-linked")
    # heavy: null for small documents without links.
    marked = stored(sized.join(groups.select("group", "heavy"), "group", "left"), "shard-groups")

    heavy = groups.where("heavy").select("group", "each", "n").collect()  # bounded by HEAVY
    placed, loads = _place_heavy([tuple(g) for g in heavy], shards, room)
    spark = docs.sparkSession
    by_group = spark.createDataFrame(placed, "group string, ends array<long>, places array<int>")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    members = marked.where("heavy").withColumn("bucket", _bucket("doc_id")).withColumn("one", F.lit(1))
    large = (running_total(members, ["group"], "bucket", ["doc_id"], "one", "number").join(F.broadcast(by_group), "group")
             .withColumn("shard", F.get("places", F.size(F.filter("ends", lambda end: end <= F.col("number"))))).select(columns))

    # Light groups start where the large ones have left room.
    draws = 1 << 30
    home = _by_room(F.pmod(F.xxhash64("doc_id"), F.lit(draws)), draws, [max(0.0, room - load) for load in loads])
    light = marked.where("NOT heavy").withColumn("home", home)
    pieces = propagate(light.groupBy("group", "home").agg(F.sum("size").alias("bytes"))
                       .select("group", "home", F.col("home").alias("shard"), "bytes"), loads, room, rounds)
    settled = stored(pieces.groupBy("group").agg(
        F.min("shard").alias("shard"), F.max("shard").alias("last"), F.sum("bytes").alias("bytes")), "shard-settled")
    whole, apart = settled.where("shard = last"), settled.where("shard <> last")

    for row in whole.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():  # one row per shard
        loads[row.shard] += row.bytes
    free = [max(0.0, room - load) for load in loads]
    # What is left, each group that is apart and each document without links, is one unit and goes to one shard.
    single = marked.where("heavy IS NULL")
    units = stored(single.select("group", F.col("size").alias("bytes")).unionAll(apart.select("group", "bytes"))
                   .withColumn("bucket", _bucket("group")).withColumn("all", F.lit(0)), "shard-units")
    left = units.agg(F.sum("bytes")).first()[0] or 1
    filled = (running_total(units, ["all"], "bucket", ["group"], "bytes", "ahead")
              .select("group", _by_room(F.col("ahead") + F.col("bytes") / 2, left, free).alias("shard")))
    rest = marked.where("heavy IS NULL OR NOT heavy").join(filled.unionAll(whole.select("group", "shard")), "group").select(columns)

    everything = stored(large.unionAll(rest).withColumn("one", F.lit(1)).withColumn(
        "bucket", _bucket("doc_id")), "shard-places")
    return running_total(everything, ["shard"], "bucket", ["doc_id", "text_crc32"], "one", "slot").select(*columns, "slot")
