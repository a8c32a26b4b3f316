"""Mixing sources of documents to target weights.

Each source's weight gives it a target number of words. Whole copies of every
document come first; what is still missing is drawn by Pareto order sampling:
documents are ranked by their random odds divided by their odds of inclusion,
and taken in that order until the missing words are reached. The last one is
taken in part, so every source meets its target to the word.

Random numbers are hashes of the document's id, so reruns agree. A source is never
sorted as a whole: documents are dealt into small groups by rank, the groups'
sums are added up, and only the group where the missing words end is sorted. Each
source then has one cut, and a document's share follows from its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.llm.frames import SPACE, WORD, packed, stored, unpacked

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Documents that one group of ranks holds on average.
GROUP_ROWS = 5000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Target words of each source, given one row (source, source_size) per source.

    ``weights`` repeat over the sources by code point, null last. The targets add
    up to the sum of all sizes; one that would exceed ``max_copies`` times its source's
    size stops there, and the others share the excess by weight.
    """
    one = F.lit(0)  # One row per source: a few at most, whatever the corpus holds.
    order = Window.partitionBy(one).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(one)
    most = max_copies * F.col("source_size")
    sizes = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1))
    # Sources stop at their maximum in order of maximum / weight. Source i stops if the words
    # left once those before it have stopped, shared by weight, would give it more.
    filled = Window.partitionBy(one).orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sizes = (sizes.withColumn("level", left / weight_left).withColumn("most", most.cast("double"))
             .withColumn("place", F.row_number().over(filled)))
    share = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
        "place", "level"))).over(everything)["level"]
    return sizes.select("source", "source_size",
                        F.least("most", F.coalesce(share * F.col("weight"), F.col("most"))).alias("target"))


def source_cuts(thin: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Per source: its target, whole copies of each document, and where the draw ends.

    ``thin`` has source, uniform (the random number) and size. Documents ranked
    before ``cut`` give one more copy; the one at ``cut`` gives ``part`` of ``part_size`` words.
    """
    sizes = thin.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sizes = stored(sizes, "mixing")
    size = F.col("source_size")
    targets = source_targets(sizes.drop("source_rows"), weights, max_copies)
    targets = (targets.join(sizes.select(F.col("source").alias("of"), "source_rows"),
                            F.col("source").eqNullSafe(F.col("of"))).drop("source")
               .withColumn("quota", F.round("target").cast("long"))
               .withColumn("copies", F.when(size > 0, F.floor(F.col("quota") / size)).otherwise(0).cast("long"))
               .withColumn("missing", F.col("quota") - F.col("copies") * size)
               # Expected share of the source that the draw takes: every document's chance of inclusion.
               .withColumn("chance", F.when(size > 0, F.col("missing") / size).otherwise(0.0))
               .withColumn("groups", F.ceil(F.col("source_rows") / GROUP_ROWS)))
    targets = stored(targets, "mixing")
    group = F.floor(F.col("uniform") * F.col("groups"))
    ranked = thin.join(targets.filter("missing > 0"), F.col("source").eqNullSafe(F.col("of"))).withColumn("group", group)
    sums = ranked.groupBy("of", "missing", "group").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("of").orderBy("group")
    ends = (sums.withColumn("before", F.sum("words").over(upto) - F.col("words"))
            .filter((F.col("before") < F.col("missing")) & (F.col("missing") <= F.col("before") + F.col("words")))
            .select(F.col("of").alias("end_of"), F.col("group").alias("end_group"), "before"))
    last = (ranked.join(ends, F.col("of").eqNullSafe(F.col("end_of")) & (F.col("group") == F.col("end_group")))
            .groupBy("of", "missing", "before", pareto_rank().alias("cut")).agg(F.sum("size").alias("part_size")))
    reached = F.col("before") + F.sum("part_size").over(Window.partitionBy("of").orderBy("cut"))
    cuts = (last.withColumn("part", F.col("missing") - (reached - F.col("part_size")))
            .filter((F.col("part") > 0) & (F.col("part") <= F.col("part_size")))
            .select(F.col("of").alias("cut_of"), "cut", "part", "part_size"))
    return stored(targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")
                  .select("of", "source_size", "target", "copies", "chance", "cut", "part", "part_size"), "mixing")


def pareto_rank() -> Column:
    """Random odds over odds of inclusion, from columns ``uniform`` and ``chance``; null where nothing is drawn."""
    return F.try_divide(F.col("uniform") / (1 - F.col("uniform")), F.col("chance") / (1 - F.col("chance")))


def mix(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target and taken (words the mix takes, repeats counted).

    Columns of these names are replaced. Sizes count words; a null text has none
    and gives none. No document gives more than ``max_copies`` times its size.
    Rows that repeat an id share one random number, so they are taken or left together.
    """
    df = packed(docs, source=F.col(f"`{source}`").cast("string"),
                uniform=(F.pmod(F.xxhash64(f"`{doc_id}`", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52),
                size=F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD)), F.lit(0)).cast("long"))
    cuts = source_cuts(stored(df.select("source", "uniform", "size"), "mixing"), weights, max_copies)
    # One row per source: Spark broadcasts it after seeing how small the stored table is.
    df = df.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    drawn = (F.when(F.col("cut").isNull() | (pareto_rank() > F.col("cut")), 0)
             .when(pareto_rank() < F.col("cut"), F.col("size"))
             .otherwise(F.round(F.col("size") * F.col("part") / F.col("part_size"))).cast("long"))
    return unpacked(df, docs.columns, size=F.col("size"), source_size=F.col("source_size"),
                    target=F.col("target"), taken=F.col("copies") * F.col("size") + drawn)


def mixed_documents(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last copy cut after its share of words."""
    taken = packed(mix(docs, text=text, **options))
    copies = taken.filter(F.col("row.taken") > 0).withColumn("left", F.explode(F.expr(
        "transform(sequence(0L, (row.taken - 1) div row.size), k -> least(row.size, row.taken - k * row.size))")))
    whole = F.col("row").getField(text)
    # Each word with the white space before it, so that a cut text keeps its layout.
    parts = F.regexp_extract_all(whole, F.lit(rf"{SPACE[:-1]}*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(parts, F.lit(1), F.col("left").cast("int")), "")
    kept = [c for c in docs.columns if c != text]
    return copies.select(*[F.col("row").getField(c).alias(c) for c in kept],
                         F.when(F.col("left") == F.col("row.size"), whole).otherwise(cut).alias(text)
                         ).select(*[F.col(f"`{c}`") for c in docs.columns])
