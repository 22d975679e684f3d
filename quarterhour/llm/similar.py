"""Groups of near-duplicate texts: Jaccard similarity of word shingles, joined without all pairs.

Texts with equal shingle sets count once.  Min-hashes of the sets deal similar texts into
groups.  The token matrix then tells for every shingle of the grouped texts whether any other
of them holds it, which bounds how far a text can overlap with any group; texts below the
bound are done, and a group is opened only for texts that may still qualify in it.

In an open group all texts are first compared with its most central one.  That links nearly
every member of a large group, and only texts that stay in different components are then
compared one by one, again within the bound.  Every link comes from whole shingle sets.

Two texts just similar enough miss each other in all ``BANDS`` groupings with a probability
of 7e-9 at a threshold of 85 %, and of 3e-6 at 80 %; more alike ones still more rarely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quarterhour.llm.tokens import RangeHash, Words, configure_batches, keeps_columns, mix, pieces
from quarterhour.session import broadcast_if_small, cut_lineage
from quarterhour.tables import read_table

#: Words in a shingle, and the least similarity in percent, unless a caller says otherwise.
SHINGLE = 5
PERCENT = 80

#: Groupings of the texts, and min-hashes that must agree in each.
BANDS = 32
ROWS = 5

_FACTORS = np.random.default_rng(5).integers(0, 1 << 64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_SKETCH = StructType([StructField("n_shingles", LongType()), StructField("set", LongType()),
                      StructField("bands", ArrayType(LongType()))])


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text and where each text's begin; A-Z count as a-z.

    A text with fewer words than a shingle has one shingle, the whole text.
    """
    w = Words(texts, lower=True)
    ranges = RangeHash(w.hash)
    start, text = w.text_of(size)
    counts = np.diff(w.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([ranges(start, start + size), ranges(w.first[short], w.first[short + 1])])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sketch(texts: pa.Array, size: int) -> pa.Array:
    hashes, first = _shingles(texts, size)
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes)
    sets = np.zeros(len(texts), dtype=np.uint64)
    bands = np.zeros((len(filled), BANDS), dtype=np.uint64)
    if len(filled):
        starts = first[filled]
        sets[filled] = mix(np.add.reduceat(mix(hashes), starts) + sizes[filled].astype(np.uint64))
        for band in range(BANDS):
            key = np.full(len(filled), band, dtype=np.uint64)
            for factor in _FACTORS[band * ROWS:(band + 1) * ROWS]:
                key = mix(key + np.minimum.reduceat(hashes * factor, starts))
            bands[:, band] = key
    ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sets.view(np.int64)), lists],
                                      names=["n_shingles", "set", "bands"])


def _by_piece(function, empty: pa.DataType):
    def whole(texts: pa.Array) -> pa.Array:
        parts = [function(p) for p in pieces(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], empty)
    return whole


def _sketches(size: int):
    kind = pa.struct([("n_shingles", pa.int64()), ("set", pa.int64()), ("bands", pa.list_(pa.int64()))])
    return F.arrow_udf(_by_piece(lambda p: _sketch(p, size), kind), _SKETCH)


def _sets(size: int):
    def lists(texts: pa.Array) -> pa.Array:
        hashes, first = _shingles(texts, size)
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
    return F.arrow_udf(_by_piece(lists, pa.list_(pa.int64())), ArrayType(LongType()))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (a, b).

    Each round points the larger neighbours of every node at its smallest one, then the
    smaller ones too, until every node has one neighbour, its root.  It needs minima and joins
    only, so no node's neighbours are gathered.
    """
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = cut_lineage(small.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
        branching = pairs.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        chained = pairs.join(pairs.select(F.col("u").alias("v")), "v", "left_semi")
        if branching.isEmpty() and chained.isEmpty():
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (x, y) of sets with the number of ``shared`` shingles and whether they are linked."""
    x, y = (sets.select(F.col("set").alias(s), F.col("shingles").alias(f"_{s}")) for s in "xy")
    shared = F.size(F.array_intersect("_x", "_y"))
    return (pairs.join(x, "x").join(y, "y").withColumn("shared", shared)
            .withColumn("linked", 100 * F.col("shared") >= percent * (F.size("_x") + F.size("_y") - F.col("shared")))
            .drop("_x", "_y"))


def _open_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows (group, set, size, held) of sets that can still be similar to another one in the group.

    ``held`` is the number of a set's shingles that any other grouped set holds.  It bounds
    every overlap, so a set with ``100 * held < percent * size`` is similar to none.
    """
    tokens = sets.select("set", F.explode("shingles").alias("token"))
    own = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("set"))
           .where(F.col("n") == 1).groupBy("set").agg(F.count(F.lit(1)).alias("own")))
    size = F.size("shingles")
    bounds = (sets.join(own, "set", "left")
              .select("set", size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("held"))
              .where(100 * F.col("held") >= percent * F.col("size")))
    live = members.join(bounds, "set")
    crowded = live.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    return live.join(crowded, "group")


def _with_centres(groups: DataFrame) -> DataFrame:
    """``groups`` with the most central set of each group: the one that meets most others over all groups."""
    met = groups.groupBy("set").agg(F.sum("members").alias("met"))
    rank = F.struct("met", "set")
    centres = groups.join(met, "set").groupBy("group").agg(F.max(rank)["set"].alias("centre"))
    return groups.join(centres, "group")


def _rest_pairs(groups: DataFrame, compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of one group in different components whose bounds allow a link.

    Groups with the same centre count as one here, so a pair is not met again in each of them.
    Two sets share at most what the one with less of it has in common with the centre, and
    of the rest at most what the one with less of it has in common with any set.
    """
    overlap = compared.select(F.col("x").alias("set"), F.col("y").alias("centre"), "shared")
    placed = (groups.select("set", "centre", "size", "held").distinct()
              .join(overlap, ["set", "centre"], "left")
              .join(roots.withColumnRenamed("node", "set"), "set", "left")
              .select(F.col("centre").alias("group"), "set", "size", "held",
                      F.coalesce("shared", "size").alias("central"),
                      F.coalesce("root", "set").alias("root"))
              .withColumn("other", F.col("held") - F.least("central", "held")))
    mixed = placed.groupBy("group").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
    placed = placed.join(mixed.where(F.col("lo") != F.col("hi")).select("group"), "group")
    a, b = placed.alias("a"), placed.alias("b")
    most = F.least("a.central", "b.central") + F.least("a.other", "b.other")
    return (a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.set") < F.col("b.set"))
                   & (F.col("a.root") != F.col("b.root"))
                   & (100 * most >= percent * (F.col("a.size") + F.col("b.size") - most)))
            .select(F.col("a.set").alias("x"), F.col("b.set").alias("y")).distinct())


def _grouped(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``row``, ``id``, ``n_shingles``, ``group`` and ``first_id`` of ``rows`` (row, id, text, linked).

    ``group`` is one of the shingle sets a row is connected with, the same for all of them, and
    ``first_id`` the smallest id among their rows; both are null for texts without words and
    for rows not to be ``linked`` whose set no other row has.
    """
    sketches = cut_lineage(rows.select("row", "id", "linked", _sketches(shingle)("text").alias("s"))
                           .select("row", "id", "linked", "s.*"))
    classes = (sketches.where((F.col("n_shingles") > 0) & F.col("linked"))
               .groupBy("set").agg(F.min("row").alias("row"), F.min("id").alias("id"), F.first("bands").alias("bands")))
    members = classes.select("set", "row", F.explode("bands").alias("group"))
    shared = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("group")
    members = cut_lineage(members.join(shared, "group"))
    grouped = members.select("set", F.col("row").alias("_row")).distinct()
    chosen = rows.join(broadcast_if_small(grouped, grouped.count()), F.col("row") == F.col("_row"))
    sets = cut_lineage(chosen.select("set", _sets(shingle)("text").alias("shingles")).dropDuplicates(["set"]))

    groups = cut_lineage(_with_centres(_open_groups(members.select("group", "set"), sets, percent)))
    central = groups.select(F.col("set").alias("x"), F.col("centre").alias("y")).where("x != y").distinct()
    compared = cut_lineage(_overlaps(central, sets, percent))
    links = compared.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b"))
    roots = connected(links)
    rest = _overlaps(_rest_pairs(groups, compared, roots, percent), sets, percent)
    more = cut_lineage(rest.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b")))
    if not more.isEmpty():
        roots = connected(links.unionByName(more))
    own = classes.select("set", F.col("id").alias("_own"))
    roots = roots.withColumnRenamed("node", "set")
    first = roots.join(own, "set").groupBy("root").agg(F.min("_own").alias("_first"))
    return (sketches.join(own.withColumn("_known", F.lit(True)), "set", "left")
            .join(roots.join(first, "root"), "set", "left")
            .select("row", "id", "n_shingles", F.coalesce("root", F.when(F.col("_known"), F.col("set"))).alias("group"),
                    F.coalesce("_first", "_own").alias("first_id")))


def find_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    Two texts are linked when their sets of ``shingle`` words are similar to ``percent`` or
    more.  ``component_id`` is the smallest id reachable over links, the row's own included.
    Texts without words, and null texts, are linked with nothing.  Rows with a null id are linked with nothing and get a null component.
    """
    configure_batches(docs.sparkSession)
    number = F.col(doc_id).cast("long")
    rows = docs.select(F.xxhash64(number, text).alias("row"), number.alias("id"), F.col(text).alias("text"),
                       number.isNotNull().alias("linked"))
    return _grouped(rows, shingle, percent).select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id")).alias("component_id"))


@keeps_columns
def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` but for near-duplicates: of each group one row with the smallest id stays.

    Every row counts by its own text, also where ids repeat or are null; a null id comes last.
    Of rows equal in every column one stays, also without words.
    """
    configure_batches(docs.sparkSession)
    row = F.xxhash64(*docs.columns)
    rows = docs.select(row.alias("row"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"),
                       F.lit(True).alias("linked"))
    found = cut_lineage(_grouped(rows, SHINGLE, PERCENT)
                        .groupBy(F.coalesce("group", "row").alias("group"), "row", "id")
                        .agg(F.count(F.lit(1)).alias("n")))
    first = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("_first"))
    judged = found.join(first, "group").withColumn("stays", F.col("row") == F.col("_first"))
    gone = judged.where(~F.col("stays") | (F.col("n") > 1)).select(F.col("row").alias("_gone"))
    kept = docs.join(gone, row == F.col("_gone"), "left_anti")
    repeated = judged.where(F.col("stays") & (F.col("n") > 1)).select(F.col("row").alias("_repeated"))
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, row == F.col("_repeated")).dropDuplicates(["_repeated"]).drop("_repeated")
    return kept.unionByName(once)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity of 85 % or more."""
    return find_groups(read_table(spark, data_dir, "documents"), shingle=4, percent=85)
