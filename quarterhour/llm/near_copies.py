"""Near copies among texts: banded min-hashes propose pairs, Bayesian tests thin them, whole sets decide.

Texts with equal shingle sets count once.  Sets that agree on a band of min-hashes share a
bucket.  A pair of a bucket is tested on its signatures, one batch of min-hashes after the
other, and dropped as soon as the posterior chance that it is similar enough falls below
``MISS``.  The survivors' whole shingle sets are compared, so every link is exact.

Only connections matter, so not every pair becomes a row.  All sets of a bucket first meet its
most central one, which connects nearly all copies of a text.  Where a bucket still holds
several components, sets outside its largest one meet the others inside tasks, in blocks of
bounded size, and only links between components come out.

A pair just similar enough shares no bucket with a chance of 7e-10 at 80 %, and a still smaller
one if it is more alike.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterhour.llm.similar import _by_piece, _overlaps, _sets, _shingles, connected
from quarterhour.llm.tokens import configure_batches, mix
from quarterhour.session import broadcast_if_small, cut_lineage
from quarterhour.tables import read_table

#: Words in a shingle, and the least similarity in percent, unless a caller says otherwise.
SHINGLE = 5
PERCENT = 80

#: Buckets of each set, and min-hashes that must agree in one.
BANDS = 40
ROWS = 4

#: Posterior chance of being similar enough below which a pair is dropped.
MISS = 1e-9

#: A signature keeps four bits of every min-hash; a batch is one 64-bit number with 16 of them.
BATCH = 16
BATCHES = BANDS * ROWS // BATCH

#: Shingles of the sets in a block; a task compares two blocks of a bucket at a time.
BLOCK = 1_000_000

_FACTORS = np.random.default_rng(12).integers(0, 1 << 64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_LOW_BITS = 0x1111111111111111
_SKETCH = "struct<n_shingles: long, set: long, bands: array<long>, signature: array<long>>"


def _sketch(texts: pa.Array, size: int) -> pa.Array:
    """Number of shingles, set hash, buckets and signature of each text; no lists without words."""
    hashes, first = _shingles(texts, size)
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes)
    sets = np.zeros(len(texts), np.uint64)
    bands = np.zeros((len(filled), BANDS), np.uint64)
    signature = np.zeros((len(filled), BATCHES), np.uint64)
    if len(filled):
        starts = first[filled]
        sets[filled] = mix(np.add.reduceat(mix(hashes), starts) + sizes[filled].astype(np.uint64))
        for i, factor in enumerate(_FACTORS):
            least = mix(np.minimum.reduceat(hashes * factor, starts))
            band, batch = i // ROWS, i // BATCH
            bands[:, band] = mix(bands[:, band] + least + np.uint64(band))
            signature[:, batch] = signature[:, batch] << np.uint64(4) | least & np.uint64(15)

    def lists(values: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, values.shape[1], 0))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel().view(np.int64)))

    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sets.view(np.int64)), lists(bands),
                                       lists(signature)], names=["n_shingles", "set", "bands", "signature"])


def most_differences(percent: int) -> list[int]:
    """How many min-hashes may differ after each batch for a pair to stay in question.

    Every similarity is equally likely beforehand.  Different min-hashes agree in their four bits
    once in 16 times.
    """
    similar = (np.arange(20_000) + 0.5) / 20_000
    agree = similar + (1 - similar) / 16
    limits = []
    for seen in range(BATCH, BATCH * BATCHES + 1, BATCH):
        differ = np.arange(seen + 1)[:, None]
        log = (seen - differ) * np.log(agree) + differ * np.log1p(-agree)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        chance = weight[:, similar >= percent / 100].sum(axis=1) / weight.sum(axis=1)
        limits.append(int(np.flatnonzero(chance >= MISS)[-1]))
    return limits


def _in_question(x: str, y: str, percent: int) -> Column:
    """Whether signatures ``x`` and ``y`` pass the test after every batch; the first failure ends it."""
    differ, passed = F.lit(0), []
    for batch, limit in enumerate(most_differences(percent)):
        bits = F.col(x)[batch].bitwiseXOR(F.col(y)[batch])
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differ = differ + F.bit_count(bits.bitwiseAND(F.lit(_LOW_BITS)))
        passed.append(differ <= limit)
    return reduce(and_, passed)


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pairs (centre, set) of ``members`` (bucket, set), the centre being the set that meets most others."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    met = members.join(sizes, "bucket").groupBy("set").agg(F.sum("n").alias("met"))
    centres = members.join(met, "set").groupBy("bucket").agg(F.max(F.struct("met", "set"))["set"].alias("centre"))
    return members.join(centres, "bucket").select("centre", "set").distinct()


def _open_cells(central: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of ``central`` groups with several components, dealt to the cells in which they meet.

    A group's members are cut into blocks of about ``BLOCK`` shingles, and cell (i, j) is where those of
    block j that are not in the group's largest component ask (``asks``) those of block i (``answers``).
    """
    placed = (central.join(roots.select(F.col("node").alias("set"), "root"), "set", "left")
              .withColumn("root", F.coalesce("root", "set")).join(sets.select("set", F.size("shingles").alias("size")), "set"))
    parts = placed.groupBy("centre", "root").agg(F.count(F.lit(1)).alias("part"), F.sum("size").alias("size"))
    groups = parts.groupBy("centre").agg(
        F.max(F.struct("part", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("parts"),
        F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks")).where("parts > 1")
    placed = (placed.join(groups, "centre").withColumn("main", F.col("root") == F.col("largest"))
              .join(sets, "set"))
    own, every = F.pmod(F.xxhash64("set"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    answering = F.transform(every, lambda other: F.struct(own.alias("i"), other.alias("j")))
    asking = F.transform(every, lambda other: F.struct(other.alias("i"), own.alias("j")))
    cells = F.explode(F.when(F.col("main"), answering).otherwise(F.array_union(answering, asking)))
    return placed.withColumn("cell", cells).select(
        "centre", "cell", "set", "root", "main", (~F.col("main") & (F.col("cell.j") == own)).alias("asks"),
        (F.col("cell.i") == own).alias("answers"), "signature", "shingles")


def _links_of_cell(members: pa.Table, limits: list[int], percent: int) -> pa.Table:
    """Links (a, b) from each asking member of a cell to one member of every component it is similar to."""
    members = members.combine_chunks()
    sets, root, main, asks, answers = (members[c].to_numpy() for c in ("set", "root", "main", "asks", "answers"))
    signature = members["signature"].chunk(0).flatten().to_numpy().view(np.uint64).reshape(-1, BATCHES)
    lists = members["shingles"].chunk(0)
    size = pc.list_value_length(lists).to_numpy()
    start = np.cumsum(size) - size
    values, shingles = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    held = np.zeros(len(values), bool)
    links = []
    for x in np.flatnonzero(asks):
        others = np.flatnonzero(answers & (root != root[x]) & (main | (sets > sets[x])))
        differ = np.zeros(len(others), np.int64)
        for batch, limit in enumerate(limits):
            bits = signature[others, batch] ^ signature[x, batch]
            bits |= bits >> np.uint64(1)
            bits |= bits >> np.uint64(2)
            differ += np.bitwise_count(bits & np.uint64(_LOW_BITS))
            others, differ = others[differ <= limit], differ[differ <= limit]
        if not len(others):
            continue
        own = shingles[start[x]:start[x] + size[x]]
        held[own] = True
        ends = np.cumsum(size[others])
        at = np.arange(ends[-1]) + np.repeat(start[others] - ends + size[others], size[others])
        shared = np.add.reduceat(held[shingles[at]], ends - size[others], dtype=np.int64)
        held[own] = False
        others = others[100 * shared >= percent * (size[x] + size[others] - shared)]
        links += [(sets[x], sets[y]) for y in others[np.unique(root[others], return_index=True)[1]]]
    a, b = zip(*links) if links else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``docs``.

    Two texts are linked when their sets of ``shingle`` words are similar to ``percent`` (80 or more)
    or more.  ``component_id`` is the smallest id reachable over links, the row's own included, and
    ``kept`` tells the rows that have it.  Null texts, texts without words and rows with a null id are
    linked with nothing and kept; the component of a null id is null.
    """
    configure_batches(docs.sparkSession)
    sketch = F.arrow_udf(_by_piece(lambda p: _sketch(p, shingle), _sketch(pa.array([], pa.string()), shingle).type), _SKETCH)
    number = F.col(doc_id).cast("long")
    rows = docs.select(F.xxhash64(number, text).alias("row"), number.alias("id"), F.col(text).alias("text"))
    sketches = cut_lineage(rows.select("row", "id", sketch("text").alias("s")).select("row", "id", "s.*"))
    classes = sketches.where("n_shingles > 0 and id is not null").groupBy("set").agg(
        F.min("row").alias("row"), F.min("id").alias("first_id"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature"))
    placed = classes.select("set", "row", "signature", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = cut_lineage(placed.drop("signature").join(shared, "bucket"))
    grouped = members.select("set", F.col("row").alias("_row")).distinct()
    chosen = rows.join(broadcast_if_small(grouped, grouped.count()), F.col("row") == F.col("_row"))
    sets = cut_lineage(chosen.select("set", _sets(shingle)("text").alias("shingles")).dropDuplicates(["set"])
                       .join(classes.select("set", "signature"), "set"))

    central = cut_lineage(_central_pairs(members.select("bucket", "set")))
    x, y = (sets.select(F.col("set").alias(s), F.col("signature").alias(f"_{s}")) for s in "xy")
    pairs = central.select(F.col("set").alias("x"), F.col("centre").alias("y")).where("x != y")
    pairs = pairs.join(x, "x").join(y, "y").where(_in_question("_x", "_y", percent)).select("x", "y")
    links = cut_lineage(_overlaps(pairs, sets, percent).where("linked").select(F.col("x").alias("a"), F.col("y").alias("b")))
    roots = connected(links)
    limits = most_differences(percent)
    more = cut_lineage(_open_cells(central, roots, sets).groupBy("centre", "cell").applyInArrow(
        lambda members: _links_of_cell(members, limits, percent), "a long, b long"))
    if not more.isEmpty():
        roots = connected(links.unionByName(more))
    roots = classes.select("set", "first_id").join(roots.withColumnRenamed("node", "set"), "set", "left")
    first = roots.groupBy(F.coalesce("root", "set").alias("root")).agg(F.min("first_id").alias("component_id"))
    found = roots.select("set", F.coalesce("root", "set").alias("root")).join(first, "root").select("set", "component_id")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sketches.join(found, "set", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: four-word shingles, similarity of 80 % or more."""
    return find_copies(read_table(spark, data_dir, "documents"), shingle=4)
