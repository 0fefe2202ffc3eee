"""The tree of conversation beginnings: which conversations share their first turns, and how much.

A z-fast trie in tables. A sequence of turns is known by the digest of each of its beginnings. Stretches without a branch
are one edge, and every edge is filed under one of its depths, its handle: the depth in it that the
highest power of two divides. A conversation looks for the edge where it leaves the tree by
binary search over such depths, so it asks for a few digests, however many turns it has. Conversations are
inserted in batches: of those that leave the tree with the same next turn, one adds its remaining turns
as a new path, and the others look again in the next batch. In the end every path is expanded
to one node for each of its turns, and what lies below a node is summed from the last batch to the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import settled

DIGEST = ["a", "b"]
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def fattest(low: str, high: str) -> Column:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return F.expr(f"{high} & shiftleft(-1, length(bin({low} ^ {high})) - 1)")


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, chars``: digest of the first ``depth`` turns, and length of the last one's text.

    Every turn is hashed with its place; the digest of a beginning is the exclusive or of its turns' hashes, 128 bits wide.
    """
    named = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *named)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("depth", F.row_number().over(order))
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(order.rowsBetween(Window.unboundedPreceding, 0)) for seed in (1, 2)]
    return placed.select("conv_id", "depth", hashes[0].alias("a"), hashes[1].alias("b"), F.length("text").alias("chars"))


def _edges(paths: DataFrame, stops: DataFrame, steps: DataFrame) -> DataFrame:
    """All edges: the ``path`` that spells each, the depth ``extent`` where it ends, and its digests at two depths.

    ``handle`` is the depth it is filed under, ``first`` that of its first turn.
    """
    cuts = stops.distinct().join(paths.select("path", "above"), "path").where("stop > above")
    start = F.coalesce(F.lag("stop").over(Window.partitionBy("path").orderBy("stop")), "above")
    edges = cuts.select("path", F.col("stop").alias("extent"), start.alias("start"))
    edges = edges.select("path", "extent", fattest("start", "extent").alias("handle"), (F.col("start") + 1).alias("first"))
    for depth in ("handle", "first"):
        edges = edges.join(steps.select("path", F.col("depth").alias(depth), F.struct(*DIGEST).alias(f"{depth}_digest")), ["path", depth])
    return edges


def _digest_at(state: DataFrame, depth: Column, steps: DataFrame) -> DataFrame:
    """``state (path, ...)`` with ``probe``, a depth, and ``digest``, that of the path's beginning there."""
    digests = steps.select("path", F.col("depth").alias("probe"), F.struct(*DIGEST).alias("digest"))
    return state.withColumn("probe", depth).join(digests, ["path", "probe"], "left")


def _agreeing(pairs: DataFrame, steps: DataFrame) -> DataFrame:
    """``path, agreed``: how deep each path agrees with path ``met``, looked for between the depths ``low`` and ``high``."""
    own = pairs.join(steps, "path").where("depth between low and high").select("path", "met", "depth", *DIGEST)
    same = own.join(steps.select(F.col("path").alias("met"), "depth", *DIGEST), ["met", "depth", *DIGEST])
    return same.groupBy("path").agg(F.max("depth").alias("agreed"))


def _exits(waiting: DataFrame, edges: DataFrame, steps: DataFrame, longest: int) -> DataFrame:
    """``waiting (path, length)`` with the path ``upper`` where each leaves the tree, and the depth ``above``; NULL and 0 at the root."""
    handles = edges.select(F.col("handle").alias("probe"), F.col("handle_digest").alias("digest"), F.col("path").alias("met"), "extent")
    nothing = [F.lit(None).cast("long").alias("upper"), F.lit(None).cast("int").alias("handle")]
    state = waiting.select("path", "length", F.lit(0).alias("low"), F.col("length").alias("high"), *nothing)
    for _ in range(longest.bit_length()):
        asking = _digest_at(state, F.when(F.col("low") < F.col("high"), fattest("low", "high")), steps)
        hit = F.col("met").isNotNull()
        state = asking.join(handles, ["probe", "digest"], "left").select(
            "path", "length", F.when(hit, F.col("extent")).otherwise(F.col("low")).alias("low"),
            F.when(hit | F.col("probe").isNull(), F.col("high")).otherwise(F.col("probe") - 1).alias("high"),
            F.coalesce("met", "upper").alias("upper"), F.when(hit, F.col("probe")).otherwise(F.col("handle")).alias("handle"),
        )
    # The last edge met agrees up to its handle at least.
    state = settled(state.select("path", "length", "upper", "handle", F.col("low").alias("extent")), "trie-search")
    met = state.where("upper is not null").select("path", F.col("upper").alias("met"), F.col("handle").alias("low"), F.col("extent").alias("high"))
    state = state.join(_agreeing(met, steps), "path", "left").fillna(0, ["agreed"])
    # Past its end, the edge with the next turn may agree for some turns, though not up to its handle.
    firsts = edges.select(F.col("first").alias("probe"), F.col("first_digest").alias("digest"), F.col("path").alias("met"), F.col("extent").alias("high"))
    past = _digest_at(state.where("agreed = extent and agreed < length").select("path", "agreed"), F.col("agreed") + 1, steps)
    past = settled(past.join(firsts, ["probe", "digest"]).select("path", "met", F.col("probe").alias("low"), "high"), "trie-next")
    further = past.select("path", "met").join(_agreeing(past, steps).withColumnRenamed("agreed", "further"), "path")
    return state.join(further, "path", "left").select("path", "length", F.coalesce("met", "upper").alias("upper"), F.coalesce("further", "agreed").alias("above"))


def _inserted(sequences: DataFrame, steps: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Paths of each batch as ``path, length, upper, above``, and where every sequence ends: ``path, at, depth``."""
    root = [F.lit(None).cast("long").alias("upper"), F.lit(0).alias("above")]
    exits = sequences.select("path", "length", *root)
    batches, ends, paths, stops = [], [], None, None
    while True:
        exits = settled(exits, "trie-batch")
        inside = exits.where("above = length")
        leaving = exits.where("above < length").withColumn("depth", F.col("above") + 1).join(steps.drop("chars"), ["path", "depth"])
        # The hash makes the choice a random one, which keeps the number of batches near the logarithm.
        chosen = leaving.groupBy("depth", *DIGEST).agg(F.min_by("path", F.struct(F.xxhash64("path"), "path")).alias("path"))
        new = settled(leaving.join(chosen.select("path"), "path", "left_semi").select("path", "length", "upper", "above"), "trie-paths")
        ends += [inside.select("path", F.col("upper").alias("at"), F.col("length").alias("depth")), new.select("path", F.col("path").alias("at"), F.col("length").alias("depth"))]
        cuts = new.select("path", F.col("length").alias("stop")).union(exits.where("upper is not null").select("upper", "above"))
        batches.append(new)
        paths, stops = (paths.union(new), stops.union(cuts)) if paths else (new, cuts)
        waiting = exits.where("above < length").join(new, "path", "left_anti").select("path", "length")
        longest = waiting.agg(F.max("length")).first()[0]
        if not longest:
            return batches, settled(reduce(DataFrame.union, ends), "trie-ends")
        exits = _exits(waiting, settled(_edges(paths, stops, steps), "trie-edges"), steps, longest)


def _summed(path_batch: DataFrame, steps: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes of one batch's paths with their sums; ``below`` holds what ends or hangs at each node."""
    nodes = steps.join(path_batch, "path").where("depth > above").join(below, ["path", "depth"], "left").fillna(0, list(SUMS))
    downward = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumns({
        "n_convs": F.sum("n_convs").over(downward),
        "conv_id": F.min("conv_id").over(downward),
        "n_children": F.col("n_children") + (F.col("depth") < F.col("length")).cast("long"),
    })
    leaf = (F.col("n_children") == 0).cast("long")
    return nodes.withColumns({
        "n_leaves": F.sum(F.col("n_leaves") + leaf).over(downward),
        "saved_tokens": F.sum(F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).over(downward),
    }).select("path", "depth", "upper", "above", "conv_id", *SUMS)


def _gathered(parts: DataFrame) -> DataFrame:
    return parts.groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of ``turns (conv_id, turn, role, text)``, and where each conversation ends in it.

    The first table has a row per different beginning, the empty one included: ``conv_id`` (the smallest that starts
    with it), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``, the characters that
    storing each shared turn once saves at and below it. ``conv_id`` and ``depth`` name a node. The second
    has ``member, conv_id, depth``: the node at which the turns of conversation ``member`` end.

    Turns are in the order of ``turn`` (NULL first), then role and text; repeated rows are turns of their own. NULL roles and texts
    count as empty, rows without ``conv_id`` are left out. ``conversations (conv_id)`` may name conversations without
    turns. Without any conversation both tables are empty. One task puts one conversation's turns in order; texts are
    hashed there and go no further.
    """
    steps = settled(beginnings(turns), "trie-steps")
    own = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *DIGEST)).alias("l")).select("conv_id", "l.*")
    ids = (turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))).where("conv_id is not null")
    silent = ids.select(F.col("conv_id").cast("long")).distinct().join(own, "conv_id", "left_anti")
    own = settled(own.union(silent.select("conv_id", F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))), "trie-conversations")
    # Equal conversations are one sequence from here on.
    sequences = settled(own.groupBy("depth", *DIGEST).agg(F.min("conv_id").alias("path"), F.count("*").alias("n_convs")).withColumnRenamed("depth", "length"), "trie-sequences")
    steps = settled(steps.withColumnRenamed("conv_id", "path").join(sequences.select("path"), "path", "left_semi"), "trie-beginnings")
    batches, ends = _inserted(sequences, steps)

    zeros = [F.lit(0).cast("long").alias(c) for c in SUMS[1:]]
    below = ends.join(sequences.select("path", "n_convs"), "path").select(F.col("at").alias("path"), "depth", F.col("path").alias("conv_id"), "n_convs", *zeros)
    done = []
    for batch in reversed(batches):
        nodes = settled(_summed(batch, steps, _gathered(below)), "trie-nodes")
        done.append(nodes)
        tops = nodes.where("depth = above + 1").withColumn("n_children", F.lit(1).cast("long"))
        below = below.union(tops.select(F.col("upper").alias("path"), F.col("above").alias("depth"), "conv_id", *SUMS))
    nodes = reduce(DataFrame.union, done)
    root = _gathered(below.where("path is null")).withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)), "upper": F.lit(None).cast("long"), "above": F.lit(None).cast("int")})
    nodes = settled(nodes.union(root.select(nodes.columns)), "trie-nodes")

    # A node's parent is the node before it on its path; a path's first node hangs on another path.
    first = F.col("depth") == F.col("above") + 1
    hung = nodes.withColumns({"on": F.when(first, F.col("upper")).otherwise(F.col("path")), "over": F.col("depth") - 1})
    names = settled(nodes.select(F.col("path").alias("at"), F.col("depth").alias("end"), F.col("conv_id").alias("node")), "trie-names")
    found = hung.join(names, F.col("on").eqNullSafe(F.col("at")) & (F.col("over") == F.col("end")), "left")
    tree = found.select("conv_id", F.col("depth").cast("long"), F.col("node").alias("parent_conv_id"), *SUMS)
    last = ends.withColumnRenamed("depth", "length").join(names, ends["at"].eqNullSafe(names["at"]) & (F.col("length") == F.col("end")))
    last = last.select("path", "node").join(sequences, "path").select(F.col("length").alias("depth"), *DIGEST, "node")
    members = own.join(last, ["depth", *DIGEST]).select(F.col("conv_id").alias("member"), F.col("node").alias("conv_id"), F.col("depth").cast("long"))
    return tree, members
