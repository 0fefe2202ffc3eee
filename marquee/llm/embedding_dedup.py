"""Near-duplicate embeddings, found by refining a neighbour graph.

Each vector starts with the nearest vectors of the same random-projection leaves as neighbours and then
looks at the neighbours of its neighbours. Links join components for good and leave
the places of a list to vectors of other components, so a list full of links hides nothing. Rounds go on
until no further link turns up and an audit against a sample compared with everything finds them complete.
Should several searches fail the audit, all vectors of a label are compared, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.neighbours import directions, usable
from marquee.llm.shared import connected_components, in_parts, settled, sized

LIST = 10
PAIRS = "a long, b long, score double"
# Vectors compared at once, and those that an audit compares with all rows.
BLOCK = 1024
AUDITED = 1000


def _codes(vector: Column, trees: int, bits: int, seed: int) -> Column:
    """For each tree, on which side of its random planes a vector lies, as an array of bit codes."""

    @F.pandas_udf("array<long>")
    def codes(vectors: pd.Series) -> pd.Series:
        found = np.zeros((len(vectors), trees), np.int64)
        for size, own in vectors.reset_index(drop=True).groupby(vectors.map(len).to_numpy()):
            planes = np.random.default_rng([seed, size]).standard_normal((size, trees * bits))
            sides = (directions(own) @ planes > 0).reshape(len(own), trees, bits)
            found[own.index] = sides @ (1 << np.arange(bits))
        return pd.Series(list(found))

    return codes(vector)


def _part_pairs(placed: DataFrame) -> DataFrame:
    """Every row once for each pair ``i, j`` of parts of its group that its ``own`` part belongs to."""
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    paired = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return paired.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})


def _tied(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each row over the links of a matrix, and the fewest links that hold the groups together."""
    group, seen, ties = np.arange(len(linked)), np.zeros(len(linked), bool), []
    for start in np.flatnonzero(linked.any(axis=1)):
        if seen[start]:
            continue
        seen[start], reached = True, [start]
        for at in reached:
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new], group[new] = True, start
            reached.extend(new)
            ties.extend((at, k) for k in new)
    return group, np.array(ties, np.int64).reshape(-1, 2)


def _pairs(ids: np.ndarray, scores: np.ndarray, apart: np.ndarray, least: np.ndarray | float, threshold: float) -> list[np.ndarray]:
    """What to keep of the compared pairs that are ``apart``, as arrays ``a, b, score``.

    Each row keeps its LIST nearest others above ``least`` among those it is linked with, directly or not, and as many
    among the rest. Links that hold a group together are kept beyond that.
    """
    scores = np.where(apart, scores, -2.0)
    group, ties = _tied(scores >= threshold)
    joined, better = group[:, None] == group[None, :], scores > least
    found = [ties]
    for side in (joined, ~joined) if len(ties) else (~joined,):
        own = np.where(side & better, scores, -2.0)
        if len(own) > LIST:
            near = np.argpartition(-own, LIST - 1, axis=1)[:, :LIST]
            at, place = np.nonzero(np.take_along_axis(own, near, axis=1) > -2.0)
            found.append(np.column_stack([at, near[at, place]]))
        else:
            found.append(np.argwhere(own > -2.0))
    a, b = np.concatenate(found).T
    return [ids[a], ids[b], scores[a, b]]


def _first_lists(nodes: DataFrame, threshold: float, trees: int, seed: int) -> DataFrame:
    """Neighbours and links ``a, b, score`` found inside the leaves of ``trees`` random trees.

    Without trees, each label is one leaf. All its vectors are then compared, and only links that hold groups
    together are returned.
    """
    # Each label is cut by as many planes as its own size needs.
    sizes = nodes.groupBy("label").agg(F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / BLOCK)) + 1).cast("int").alias("bits"))
    sizes = settled(sizes, "label-sizes")
    codes = _codes(F.col("vector"), trees, sizes.agg(F.max("bits")).first()[0] or 0, seed) if trees else F.array(F.lit(0).cast("long"))
    least = -2.0 if trees else np.inf
    leaf = ["label", "size", "tree", "code"]
    placed = nodes.select("id", "label", F.size("vector").alias("size"), F.posexplode(codes).alias("tree", "code"))
    placed = placed.join(sized(sizes), "label").withColumn("code", F.pmod("code", F.pow(F.lit(2), "bits").cast("long"))).drop("bits")
    placed = in_parts(settled(placed, "leaves"), leaf, BLOCK).join(nodes.select("id", "vector"), "id")

    def lists(group: pd.DataFrame) -> pd.DataFrame:
        rows, own = directions(group["vector"]), group["own"].to_numpy()
        apart = ~np.eye(len(rows), dtype=bool)
        if (own != own[0]).any():
            apart = own[:, None] != own[None, :]
        return pd.DataFrame(dict(zip(["a", "b", "score"], _pairs(group["id"].to_numpy(), rows @ rows.T, apart, least, threshold))))

    grouped = _part_pairs(placed).select(*leaf, "i", "j", "own", "id", "vector").groupBy(*leaf, "i", "j")
    return grouped.applyInPandas(lists, PAIRS)


def _shortened(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """``a, b, score, inside``: each vector's nearest neighbours inside its component and as many outside.

    All links found lie inside, so they never take the places of neighbours that may lead to another component.
    """
    single = lists.groupBy("a", "b").agg(F.max("score").alias("score"))
    known = sized(roots)
    for end in ("a", "b"):
        root = known.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        single = single.join(root, end, "left").withColumn(f"{end}_root", F.coalesce(f"{end}_root", end))
    placed = single.select("a", "b", "score", (F.col("a_root") == F.col("b_root")).alias("inside"))
    place = F.row_number().over(Window.partitionBy("a", "inside").orderBy(F.desc("score"), "b"))
    return placed.withColumn("place", place).where(F.col("place") <= LIST).drop("place")


def _refined(nodes: DataFrame, lists: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b, score`` of different components that share a neighbour and are nearer than those listed, or linked.

    A vector meets the neighbours of its neighbours at the neighbour in between, where both vectors are brought.
    """
    last = lists.where("not inside").groupBy("a").agg(F.when(F.count("*") >= LIST, F.min("score")).alias("last"))
    carried = nodes.select("id", "vector").join(roots.withColumnRenamed("node", "id"), "id", "left").join(last.withColumnRenamed("a", "id"), "id", "left")
    carried = carried.select("id", "vector", F.coalesce("root", "id").alias("root"), F.coalesce("last", F.lit(-2.0)).alias("last"))
    ends = lists.select(F.col("a").alias("via"), F.col("b").alias("id")).union(lists.select(F.col("b").alias("via"), F.col("a").alias("id"))).distinct()
    buckets = max(1, ends.count() // (4 * BLOCK))
    bucket = F.when(F.col("parts") > 1, F.col("via")).otherwise(-1 - F.pmod(F.xxhash64("via"), F.lit(buckets)))
    met = _part_pairs(in_parts(ends, ["via"], BLOCK).withColumn("bucket", bucket)).join(carried, "id")

    def closer(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("via", ignore_index=True)
        found = []
        for _, one in group.groupby(group["vector"].map(len).to_numpy()):
            rows = directions(one["vector"])
            ids, root, last, own, via = (one[c].to_numpy() for c in ("id", "root", "last", "own", "via"))
            cuts = np.flatnonzero(np.diff(via)) + 1
            for k, end in zip([0, *cuts], [*cuts, len(via)]):
                at = slice(k, end)
                apart = root[at, None] != root[None, at]
                if group["i"].iloc[0] != group["j"].iloc[0]:
                    apart &= own[at, None] != own[None, at]
                scores = rows[at] @ rows[at].T
                if (apart & (scores > last[at, None])).any():
                    found.append(_pairs(ids[at], scores, apart, last[at, None], threshold))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(["a", "b", "score"], columns))).astype({"a": "int64", "b": "int64", "score": "float64"})

    columns = ["bucket", "i", "j", "own", "via", "id", "root", "last", "vector"]
    return met.select(*columns).groupBy("bucket", "i", "j").applyInPandas(closer, PAIRS)


def _link_counts(nodes: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """``id, links``: how many vectors of its component each vector links to, copies included.

    Components are compared in blocks and only counts leave a block. Small components share one.
    """
    members = settled(nodes.join(roots.withColumnRenamed("node", "id"), "id"), "component-members")
    buckets = max(1, members.count() // BLOCK)
    placed = in_parts(members, ["root"], BLOCK)
    bucket = F.when(F.col("parts") > 1, F.col("root")).otherwise(-1 - F.pmod(F.xxhash64("root"), F.lit(buckets)))
    paired = _part_pairs(placed.withColumn("bucket", bucket))

    def counts(group: pd.DataFrame) -> pd.DataFrame:
        linked = np.zeros(len(group), np.int64)
        for _, own in group.reset_index(drop=True).groupby(group["vector"].map(len).to_numpy()):
            rows, root, part = directions(own["vector"]), own["root"].to_numpy(), own["own"].to_numpy()
            near = (rows @ rows.T >= threshold) & (root[:, None] == root[None, :])
            if group["i"].iloc[0] != group["j"].iloc[0]:
                near &= part[:, None] != part[None, :]
            np.fill_diagonal(near, False)
            linked[own.index] = near @ own["copies"].to_numpy()
        return pd.DataFrame({"id": group["id"].to_numpy(), "links": linked})

    columns = ["bucket", "i", "j", "own", "root", "id", "copies", "vector"]
    counted = paired.select(*columns).groupBy("bucket", "i", "j").applyInPandas(counts, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def _audited_recall(nodes: DataFrame, counts: DataFrame, threshold: float) -> float:
    """Mean share of its links that the graph has for a vector, over about AUDITED sampled ones compared with all rows.

    Every vector with links counts the same, so a large group does not hide what small ones lack.
    """
    share = AUDITED / max(1, nodes.count())
    place = F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1_000_000)) / 1e6
    asked = nodes.where(place < share).select("id", "label", "vector").toPandas()

    def compared(batches):
        for batch in batches:
            total = np.zeros(len(asked), np.int64)
            for (label, size), own in batch.groupby(["label", batch["vector"].map(len)]):
                at = np.flatnonzero((asked["label"] == label) & (asked["vector"].map(len) == size))
                if len(at):
                    near = directions(asked["vector"].iloc[at]) @ directions(own["vector"]).T >= threshold
                    near &= asked["id"].to_numpy()[at][:, None] != own["id"].to_numpy()[None, :]
                    total[at] += near @ own["copies"].to_numpy()
            yield pd.DataFrame({"id": asked["id"], "links": total})

    if not len(asked):
        return 1.0
    truth = nodes.mapInPandas(compared, "id long, links long").groupBy("id").agg(F.sum("links").alias("all"))
    shares = truth.where(F.col("all") > 0).join(counts, "id", "left").select(F.coalesce(F.col("links") / F.col("all"), F.lit(0.0)).alias("share"))
    mean = shares.agg(F.avg("share")).first()[0]
    return 1.0 if mean is None else mean


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, trees: int = 8, recall: float = 0.99, searches: int = 4) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors (id, label, vector)``.

    Vectors of one label link at a cosine of ``threshold``. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id reachable over links, ``kept`` marks it. Vectors
    without a label, NULL, zero, or with NULL or non-finite components link with nothing. Equal vectors
    are compared once and counted in full. As long as an audit finds less than ``recall`` of the links of
    a vector on average, the search goes on from ``trees`` more random trees. After ``searches`` of them the
    vectors of each label are all compared, which costs the square of their number and misses no link.
    """
    able = vectors.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    value = F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", "label", F.lit(1)).alias("b"))
    values = settled(able.select("id", value.alias("value")).distinct(), "vector-values")
    classes = values.groupBy("value").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    one = able.select("id", "label", "vector").dropDuplicates(["id"])
    nodes = settled(one.join(classes.select(F.col("first").alias("id"), "copies"), "id"), "vector-nodes")

    spark = vectors.sparkSession
    lists, roots = spark.createDataFrame([], PAIRS), spark.createDataFrame([], "node long, root long")
    for attempt in range(searches + 1):
        compare_all = attempt == searches
        found = settled(_first_lists(nodes, threshold, 0 if compare_all else trees, attempt), "neighbours")
        while True:
            links = found.where(F.col("score") >= threshold).select("a", "b")
            roots = settled(connected_components(links.union(roots)), "roots")
            if compare_all:
                break
            lists = settled(_shortened(lists.select("a", "b", "score").union(found), roots), "neighbours")
            found = settled(_refined(nodes, lists, roots, threshold), "neighbours")
            if found.where(F.col("score") >= threshold).isEmpty():
                break
        counts = settled(_link_counts(nodes, roots, threshold), "link-counts")
        if compare_all or _audited_recall(nodes, counts, threshold) >= recall:
            break
    found = classes.join(roots.withColumnRenamed("node", "first"), "first", "left").join(counts.withColumnRenamed("id", "first"), "first", "left")
    found = found.select("value", F.coalesce("root", "first").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    of_row = values.join(found, "value").select("id", "component", "links")
    component = F.coalesce("component", "id")
    return vectors.select("id").join(of_row, "id", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
