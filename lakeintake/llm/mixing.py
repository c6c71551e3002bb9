"""Mixing sources to target weights by weighted sampling without replacement.

Each source first passes whole as often as its target allows (complete epochs). The rest is a weighted
sample: every document draws an exponential key divided by its quality weight, and the smallest keys are
taken until the next one's words no longer fit into what is left of the target. One more document, whose size
comes nearest to the gap, then closes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.llm.columns import free_name
from lakeintake.session import work_dir

BINS = 65536
NOISE = r"[*#$%&|!<>{}\[\]=_~^\\]"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """Share of a text's characters that are not markup or noise symbols, at least 0.05."""
    kept = 1 - F.regexp_count(text, F.lit(NOISE)) / F.nullif(F.length(text), F.lit(0))
    return F.greatest(F.lit(0.05), F.coalesce(kept, F.lit(0.05)))


def source_targets(sizes: DataFrame, most_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order (null last) weigh 1, 2, 3, repeating, and share the size of everything by
    weight. A source takes ``most_epochs`` times its size at most; what it cannot take is shared by the
    others by weight. With the sources sorted by how soon they fill, each one's level is what it and all later ones
    would reach if the earlier ones were full; it rises up to the last source that fills, so the highest
    is the one that holds.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = totals.withColumn("share", (F.row_number().over(by_name) - 1) % 3 + 1)
    totals = totals.withColumn("most", F.col("source_size") * F.lit(most_epochs))
    fill = Window.orderBy(F.col("most") / F.col("share"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    totals = totals.withColumn("level", left / F.sum("share").over(onward))
    totals = totals.withColumn("reached", F.max("level").over(everything))
    target = F.least(F.col("reached") * F.col("share"), F.col("most").cast("double"))
    return totals.select("source", "source_size", target.alias("target"))


def _running_cut(rows: DataFrame, by: str, amount: str) -> DataFrame:
    """Adds ``upto`` and ``before``: sums of ``amount`` with and without the row's own value of ``by``, in its source."""
    rows = rows.withColumn("upto", F.sum(amount).over(Window.partitionBy("source").orderBy(by)))
    return rows.withColumn("before", F.col("upto") - F.sum(amount).over(Window.partitionBy("source", by)))


def mix(
    docs: DataFrame, id: str, source: str, text: str, most_epochs: int = 3, seed: int = 42, name: str = "mix"
) -> DataFrame:
    """All columns of ``docs`` and ``name``: a struct of size, source_size, target, copies and taken.

    ``copies`` says how often the mix takes the document and ``taken`` how many words that gives. Documents
    with equal keys (repeated ids) are taken or left together. Null texts have size 0.

    The running sum needs no sort of a whole source: keys fall in bins, the bins' sums show in which one the
    target is reached, and only that bin's documents are put in order.
    """
    work_dir(docs.sparkSession)
    uniform = (F.pmod(F.xxhash64(F.col(id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / quality_weight(F.col(text))
    drawn = F.struct(word_count(F.col(text)).alias("size"), key.alias("key"))
    rows = docs.select(F.col(source).alias("source"), drawn.alias("drawn")).select("source", "drawn.*")
    rows = rows.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS)).checkpoint()

    targets = source_targets(rows, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = targets.withColumn("epochs", epochs)
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint()

    bins = _running_cut(rows.groupBy("source", "bin").agg(F.sum("size").alias("size")), "bin", "size")
    same = F.col("t.source").eqNullSafe(F.col("b.source"))
    reached = bins.alias("b").join(targets.alias("t"), same).where("before < rest").groupBy("b.source")
    last = reached.agg(F.max_by(F.struct("bin", F.col("rest") - F.col("before")), "bin").alias("last"))
    last = last.select("source", "last.bin", F.col("last.col2").alias("room"))

    same = F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.bin") == F.col("l.bin"))
    border = rows.alias("r").join(last.alias("l"), same).select("r.*", "room")
    fitting = _running_cut(border, "key", "size").where("upto <= room").groupBy("source")
    cuts = fitting.agg(F.max("key").alias("cut"), F.max("upto").alias("used"))
    same = F.col("l.source").eqNullSafe(F.col("c.source"))
    gap = F.col("room") - F.coalesce("used", F.lit(0))
    ends = last.alias("l").join(cuts.alias("c"), same, "left").select("l.source", "bin", "cut", gap.alias("gap")).checkpoint()

    def sampled(bin: Column, key: Column, end: str) -> Column:
        last_bin = F.col(f"{end}.bin")
        inside = (bin < last_bin) | ((bin == last_bin) & (key <= F.col(f"{end}.cut")))
        return F.coalesce(inside, F.lit(False))

    left_out = rows.alias("r").join(ends.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")))
    left_out = left_out.where(~sampled(F.col("r.bin"), F.col("key"), "e") & (F.col("size") < 2 * F.col("gap")) & (F.col("size") > 0))
    nearest = F.struct(F.abs(F.col("size") - F.col("gap")), "key")
    closing = left_out.groupBy("r.source").agg(F.min_by("key", nearest).alias("closing"))

    end = free_name(docs, "plan")
    plan = (
        targets.alias("t")
        .join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
        .join(closing.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select(F.struct("t.source", "source_size", "target", "epochs", "bin", "cut", "closing").alias(end))
    )
    mixed = docs.withColumn(name, drawn).join(plan, docs[source].eqNullSafe(F.col(f"{end}.source")))
    key = F.col(f"{name}.key")
    again = sampled(F.floor((1 - F.exp(-key)) * BINS), key, end) | F.coalesce(key == F.col(f"{end}.closing"), F.lit(False))
    copies = F.col(f"{end}.epochs") + again.cast("int")
    result = F.struct(
        F.col(f"{name}.size").alias("size"),
        F.col(f"{end}.source_size").alias("source_size"),
        F.col(f"{end}.target").alias("target"),
        copies.alias("copies"),
        (copies * F.col(f"{name}.size")).alias("taken"),
    )
    return mixed.withColumn(name, result).drop(end)


def mixed_documents(docs: DataFrame, id: str, source: str, text: str) -> DataFrame:
    """The mix itself: each document's row as often as the mix takes it."""
    name = free_name(docs, "mix")
    mixed = mix(docs, id, source, text, name=name)
    return mixed.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(f"{name}.copies").cast("int")))).drop(name)
