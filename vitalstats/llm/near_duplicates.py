"""Near-duplicate documents by the similarity of their sets of word shingles.

Each distinct set gets a signature of 32 min-hashes of 16 bits. Equal places of
two signatures estimate the sets' similarity, so similar sets have a small
distance (number of places that differ). A multi-index finds all pairs up to
distance 15: the 32 places form 8 chunks of 4, so one chunk at least has no more
than one difference, and both sets share the key of that chunk without that
place. Each set therefore gets 8 x 4 keys. Two sets that are 80 % alike miss
every key with a probability of about one in a million.

Sets with a key in common are confirmed on their full shingles, without ever
writing out all pairs of a large group:

1. Each key names the one of its sets with the most company over all keys as its
   centre, which in a group of edited copies is the least edited one. Every other
   set is compared with the centre only. Confirmed links form components.
2. Sets that are far from their centre mostly share a passage with it, as many documents
   may, and are no copies of anything. Distances (1 - similarity) obey the triangle
   inequality, so a set below 60 % can only be linked with sets below 80 %. These alone get
   a second, longer signature of 17 chunks of 7 places (all pairs up to distance 33 of
   119), whose keys a shared passage rarely meets, and are compared with new centres.
3. A set that is not in the component of its centre may still be linked with another
   set of that centre. Two such sets are alike only if they differ from the centre in
   largely the same shingles. A join on those shingles, rarest first, finds the pairs
   that can share enough of them; only these are compared, and no link is lost.

Exact copies share one set from the start, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors
from vitalstats.llm.components import components
from vitalstats.llm.frames import stored
from vitalstats.llm.shingles import mixed, shingle_sets

# Chunks of a signature and places in each: for all sets, and for those far from their centre.
SHORT, LONG = (8, 4), (17, 7)
# Shingles hashed at a time, so that a very long text needs little memory.
BLOCK = 4096
_FACTORS = np.random.default_rng(3).integers(1, 1 << 62, (LONG[0] * LONG[1], 1), dtype=np.uint64) * 2 + 1


def signature_keys(shingles: np.ndarray, chunks: int, places: int) -> np.ndarray:
    """The keys of a set: for each chunk of its signature and each place in it, the other places."""
    factors = _FACTORS[:chunks * places]
    least = np.min([mixed(shingles[None, at:at + BLOCK] * factors).min(axis=1)
                    for at in range(0, len(shingles), BLOCK)], axis=0)
    parts = (least & np.uint64(0xFFFF)).reshape(chunks, places) * _FACTORS[:places, 0]
    others = parts.sum(axis=1, keepdims=True) - parts
    return mixed(others.ravel() + np.arange(1, chunks * places + 1, dtype=np.uint64) * _FACTORS[places, 0])


def _content(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _profiles(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, keys = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                contents.append(_content(s) if len(s) else None)
                keys.append(signature_keys(s, *SHORT).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "content", "keys"])
    return profile


def _sets(words: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                sets = list(shingle_sets(batch.column(0).slice(at, 256), words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_content(s) for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])
    return collect


def _long_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [signature_keys(s.values.to_numpy().view(np.uint64), *LONG).view(np.int64) for s in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["node", "keys"])


def _with_centres(keyed: DataFrame) -> DataFrame:
    """Pairs of a centre (a) and another set (b) that share a key in ``keyed`` (node, key)."""
    shared_keys = keyed.groupBy("key").agg(F.count("*").alias("sets")).filter("sets > 1")
    keyed = stored(keyed.join(shared_keys, "key"), "near-duplicates")
    company = keyed.groupBy("node").agg(F.sum("sets").alias("company"))
    centres = keyed.join(company, "node").groupBy("key").agg(F.max(F.struct("company", "node"))["node"].alias("centre"))
    return stored(keyed.join(centres, "key").filter("node != centre").select(
        F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), "near-duplicates")


def _named(sets: DataFrame, pairs: DataFrame, one: str, other: str) -> DataFrame:
    """The ``sets`` that ``pairs`` names in two columns: few, so all others are left out before a shuffle."""
    return sets.join(pairs.select(F.col(one).alias("node")).union(pairs.select(other)), "node", "left_semi")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the similarity of their full sets."""
    sets = _named(sets, pairs, "a", "b")
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(one, "a").join(other, "b")
            .select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right") - shared).alias("union")))


def _possible_pairs(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with one centre, but of different groups, that may be alike.

    ``placed`` has centre, node, size, inside (shingles shared with the centre), group
    and apart (not in the centre's group). Shingles in which a set differs from its centre
    are its edits. Two sets of n and m edits that share k of them differ in n + m - 2k
    shingles, so their sizes and edits tell how many they must share.
    """
    near, far = 100 + percent, 100 - percent
    sets = _named(sets, placed, "centre", "node")
    own = sets.select("node", "shingles")
    of_centre = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("known"))
    edits = stored(placed.join(own, "node").join(of_centre, "centre").select(
        "centre", "node", "apart", "group", "size", F.size("known").alias("centre_size"),
        (F.col("size") + F.size("known") - 2 * F.col("inside")).alias("edits"),
        F.explode(F.concat(F.array_except("shingles", "known"), F.array_except("known", "shingles"))).alias("edit")),
        "near-duplicates")
    uses = edits.groupBy("centre", "edit").agg(F.count("*").alias("uses")).filter("uses > 1")
    # Taken from the rarest edit on, the first one that two sets share leaves both
    # enough others to share. ``left`` counts the set's shared edits from each one on.
    onward = Window.partitionBy("centre", "node").orderBy(F.desc("uses"), F.desc("edit"))
    ranked = edits.join(uses, ["centre", "edit"]).withColumn("left", F.row_number().over(onward))
    # Least numbers that follow from one of both sets not being alike to the centre.
    for_apart = 2 * near * F.col("left") >= near * F.col("edits") - far * (F.col("size") + F.col("centre_size"))
    for_other = near * F.col("left") > percent * F.col("edits")
    ranked = stored(ranked.filter((F.col("apart") & for_apart) | for_other).select(
        "centre", "edit", "node", "apart", "group", "size", "edits", "left"), "near-duplicates")

    apart = ranked.filter("apart").select("centre", "edit", *[
        F.col(c).alias(f"own_{c}") for c in ("node", "group", "size", "edits", "left")])
    new = (F.col("group") != F.col("own_group")) & (~F.col("apart") | (F.col("node") > F.col("own_node")))
    enough = 2 * near * F.least("left", "own_left") >= (
        near * (F.col("edits") + F.col("own_edits")) - far * (F.col("size") + F.col("own_size")))
    pairs = apart.join(ranked.filter(for_other), ["centre", "edit"]).filter(new & enough)
    return stored(pairs.select(F.least("own_node", "node").alias("a"), F.greatest("own_node", "node").alias("b"))
                  .distinct(), "near-duplicates")


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id of its group) and kept.

    Documents are linked if their sets of shingles of ``words`` words are at least
    ``percent`` alike; A-Z count as a-z. Texts without words, and rows without an id, are
    linked with nothing and kept. Rows that repeat an id count as separate documents
    with that id.
    """
    ensure_on_executors(docs.sparkSession)
    kind = dict(docs.dtypes)[doc_id]
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    found = stored(source.mapInArrow(
        _profiles(words), f"id {kind}, n_shingles long, content binary, keys array<long>"), "near-duplicates")

    linkable = found.filter("content is not null and id is not null")
    nodes = stored(linkable.groupBy(F.col("content").alias("node")).agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys")),
        "near-duplicates")
    pairs = _with_centres(nodes.select("node", F.explode("keys").alias("key")))
    met = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = nodes.join(met, "node").select(F.col("first_id").alias("id")).distinct()
    sets = source.join(wanted, "id").select("text").mapInArrow(_sets(words), "node binary, shingles array<long>")
    sets = stored(sets.filter(F.size("shingles") > 0), "near-duplicates")

    alike = 100 * F.col("shared") >= percent * F.col("union")
    far = 100 * F.col("shared") < (2 * percent - 100) * F.col("union")
    # The smaller set's size over the larger one's is the most that two sets can be alike:
    # many pairs are far by their sizes alone and need no comparison.
    sizes = nodes.select("node", "size")
    most = {"shared": F.least("a_size", "b_size"), "union": F.greatest("a_size", "b_size")}
    pairs = stored(pairs.join(sizes.toDF("a", "a_size"), "a").join(sizes.toDF("b", "b_size"), "b")
                   .select("a", "b", *[c.alias(name) for name, c in most.items()])
                   .select("a", "b", far.alias("far")), "near-duplicates")
    stars = stored(_compared(pairs.filter("not far").select("a", "b"), sets), "near-duplicates")
    unlike = stars.filter(~alike).select("a", "b", far.alias("far")).union(pairs.filter("far"))
    loose = unlike.groupBy("a").agg(F.count("*").alias("sets"), F.max("far").alias("any")).filter("sets > 1 and any")
    again = unlike.join(loose.select("a"), "a").select(F.col("b").alias("node")).distinct()
    keys = sets.join(again, "node").select("node", "shingles").mapInArrow(_long_keys, "node binary, keys array<long>")
    more = _with_centres(stored(keys, "near-duplicates").select("node", F.explode("keys").alias("key")))
    stars = stars.filter(~far).union(stored(_compared(more, sets), "near-duplicates")).distinct()
    groups = stored(components(stars.filter(alike).select("a", "b")), "near-duplicates")

    named = groups.select("node", F.col("component").alias("group"))
    placed = (stars.select(F.col("a").alias("centre"), F.col("b").alias("node"), F.col("shared").alias("inside"))
              .join(nodes.select("node", "size"), "node").join(named, "node", "left")
              .join(named.select(F.col("node").alias("centre"), F.col("group").alias("centre_group")), "centre", "left")
              .withColumn("group", F.coalesce("group", "node"))
              .withColumn("apart", F.col("group") != F.coalesce("centre_group", "centre")).drop("centre_group"))
    placed = stored(placed, "near-duplicates")
    crowded = placed.groupBy("centre").agg(F.count("*").alias("sets"), F.max("apart").alias("any")).filter("sets > 1 and any")
    placed = stored(placed.join(crowded.select("centre"), "centre"), "near-duplicates")
    more = _compared(_possible_pairs(placed, sets, percent), sets).filter(alike).select("a", "b")
    joined = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    grouped = found.join(joined.withColumnRenamed("node", "content"), "content", "left").withColumn(
        "component", F.when(F.col("id").isNotNull(), F.coalesce("component", "content")))
    grouped = stored(grouped.select("id", "n_shingles", "component"), "near-duplicates")
    smallest = grouped.filter("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return (grouped.join(smallest, "component", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("smallest", "id").alias("component_id"),
                    F.coalesce(F.coalesce("smallest", "id") == F.col("id"), F.lit(True)).alias("kept")))
