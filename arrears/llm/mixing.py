"""Mix sources to target sizes by pivotal rounding of fractional copy counts.

Every document of a source should appear ``target / source size`` times. Its
whole part is certain; the fractional parts are rounded in pairs. A pair moves
words of probability from one document to the other, in a random direction
that leaves both expectations as they were, until one of them is certain. The
open one meets the next document. Blocks of documents do this side by side;
what each leaves open goes to the next level of a reduction tree, so a source
of any size is never gathered in one task. A pair keeps its expected number of
words. The one document open at the root goes to the nearer count; the words
this adds or takes are made up by shorter documents of the root's block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import settle

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``size``): ``source_size`` and ``target``.

    Sources take the weights in turn, in code-point order with null last. They
    share ``share`` times all words by weight; no target exceeds ``cap`` times
    its source's words, and the excess goes to the others by weight. Sources
    are filled in order of the share at which they reach their cap, so the
    common level of the rest follows from running sums.
    """
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", F.expr("row_number() OVER (ORDER BY source NULLS LAST) - 1"))
            .withColumn("weight", F.element_at(turns, (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("most", F.lit(float(cap)) * F.col("source_size"))
            .withColumn("open_weight", F.expr("sum(weight) OVER (ORDER BY most / weight DESC, turn DESC)"))
            .withColumn("full", F.expr("coalesce(sum(most) OVER (ORDER BY most / weight, turn"
                                       " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"))
            .withColumn("total", F.expr(f"sum(source_size) OVER () * {float(share)}D"))
            .withColumn("level", F.expr("(total - full) / open_weight"))
            .withColumn("level", F.expr("max(CASE WHEN level * weight <= most THEN level END) OVER ()"))
            .select("source", "source_size",
                    F.expr("CASE WHEN level IS NULL THEN most ELSE least(most, level * weight) END").alias("target")))


def round_block(items: Column, seed: int) -> Column:
    """Fold an array of open documents: those that became certain (``done``) and the one left open (``held``)."""

    def meet(state: Column, x: Column) -> Column:
        h = state["held"]
        up = F.least((1 - h["p"]) * h["size"], x["p"] * x["size"])  # words that can move to h
        down = F.least(h["p"] * h["size"], (1 - x["p"]) * x["size"])  # words that can move to x
        drawn = F.pmod(F.xxhash64(h["order"], x["order"], F.lit(seed)), F.lit(2**20)) / 2**20
        rises = drawn * (up + down) < down
        h_next = h.withField("p", F.when(rises, _settled(h["p"] + up / h["size"])).otherwise(
            _settled(h["p"] - down / h["size"])))
        x_next = x.withField("p", F.when(rises, _settled(x["p"] - up / x["size"])).otherwise(
            _settled(x["p"] + down / x["size"])))
        h_certain = h_next["p"].isin(0.0, 1.0)
        return F.struct(F.when(h_certain, x_next).otherwise(h_next).alias("held"),
                        F.array_append(state["done"], F.when(h_certain, h_next).otherwise(x_next)).alias("done"))

    start = F.struct(items[0].alias("held"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, meet)


def close_root(state: Column) -> Column:
    """All documents of a source's last block, certain, with their words as near as may be to the expected ones."""
    held = state["held"]
    closed = held.withField("p", F.round(held["p"]))
    surplus = (closed["p"] - held["p"]) * held["size"]

    def make_up(s: Column, x: Column) -> Column:
        change = F.when(x["p"] > 0, -x["size"]).otherwise(x["size"])
        flips = F.abs(s["surplus"] + change) < F.abs(s["surplus"])
        return F.struct(F.when(flips, s["surplus"] + change).otherwise(s["surplus"]).alias("surplus"),
                        F.array_append(s["done"], F.when(flips, x.withField("p", 1 - x["p"])).otherwise(x)).alias("done"))

    longest_first = F.sort_array(state["done"], asc=False)
    return F.aggregate(longest_first, F.struct(surplus.alias("surplus"), F.array(closed).alias("done")), make_up)["done"]


def _settled(p: Column) -> Column:
    """Rounding errors of the arithmetic must not keep a certain document open."""
    return F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                seed: int = 7, block: int = 128) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` counts the words of ``text`` (null: 0), ``copies`` is how often
    the mix holds the document, ``taken`` the words that makes. Null sources
    form one source. Documents without words get no copy. Repeated rows are
    rounded each for itself. Draws depend on ids, sizes and ``seed`` only, so
    reruns agree. Other columns are ignored; an empty table gives no rows.
    """
    sizes = settle(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")))
    targets = source_targets(sizes, weights, share, cap)
    rows = sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.*", "source_size", "target",
        F.expr("CASE WHEN source_size > 0 THEN target / source_size ELSE 0D END").alias("rate"))
    rows = settle(rows.select("*", F.floor("rate").cast("long").alias("whole"),
                              (F.col("rate") - F.floor("rate")).alias("p")))
    certain = "size = 0 OR p = 0"
    keys = ["source", "source_size", "target"]
    columns = ["doc_id", "size", "source_size", "target", "whole", "p"]
    done = [rows.where(certain).select(*columns)]
    open_rows = rows.where(f"NOT ({certain})").select(*keys, F.struct(
        "size", F.xxhash64("doc_id", F.lit(seed)).alias("order"), "doc_id", "whole", "p").alias("item"))
    most = _largest_source(open_rows)
    level = 0
    while most:
        level += 1
        blocks = -(-most // block)
        # Blocks are dealt by a hash of the document; every source uses as many as the largest needs at most.
        groups = open_rows.groupBy(*keys, F.expr(f"pmod(xxhash64(item.order, {level}), {blocks})").alias("block"))
        folded = settle(groups.agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
                            .select(*keys, round_block(F.col("items"), seed + level).alias("s")))
        certain_items = close_root(F.col("s")) if blocks == 1 else F.col("s.done")
        done.append(folded.select(*keys, F.explode(certain_items).alias("i")).select(
            "i.doc_id", "i.size", "source_size", "target", "i.whole", "i.p"))
        if blocks == 1:
            break
        open_rows = folded.select(*keys, F.col("s.held").alias("item"))
        most = _largest_source(open_rows)
    result = done[0]
    for part in done[1:]:
        result = result.unionAll(part)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("p").cast("long")).otherwise(0)
    return result.select("doc_id", "size", "source_size", "target", copies.cast("long").alias("copies"),
                         (copies * F.col("size")).cast("long").alias("taken"))


def _largest_source(open_rows: DataFrame) -> int:
    return open_rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0


def take_copies(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as ``mix`` says, whose ``doc_id`` holds the values of ``key``, each once."""
    copies = mix.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    return (docs.join(copies, F.col(key).eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.expr("sequence(1L, _copies)"))).select(*docs.columns))
