"""Mixing a corpus to target shares of sources, languages and topics.

Iterative proportional fitting: the token weight of every (source, language, topic) cell is
scaled until each margin has its target share. Documents are then drawn with the
probabilities that give those weights, so the sample has the target mix in expectation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe
from marquee.llm.shared import kept_in_worker, settled, sized

MARGINS = ("source", "lang", "topic")
TOPICS = 6
BUCKETS = 256

# Cells whose weights are fitted at once. More are fitted by joins, which take several jobs a round.
FEW_CELLS = 50_000


class TokenCounter:
    """Token ids of texts as an array, by the library's own encoder.

    It gives up on some very long runs of white space; those texts go to the encoder of :mod:`marquee.llm.bpe`, whose
    ids are the same.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.slow = ranks, None
        self.fast = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            self.slow = self.slow or bpe.TextEncoder(self.ranks)
            return np.frombuffer(self.slow.encode_all([text])[0], "<u4")


def topic_vector(ids: np.ndarray) -> np.ndarray:
    """Share of each hashed token in a text, square-rooted so that common tokens do not rule."""
    buckets = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) % np.uint64(2**61 - 1) % np.uint64(BUCKETS)
    return np.sqrt(np.bincount(buckets.astype(np.int64), minlength=BUCKETS) / max(1, len(ids))).astype(np.float32)


def measured(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """``tokens`` of each text and its topic vector ``profile``, packed, from one encoding."""
    shared = spark.sparkContext.broadcast({"ranks": bpe.read_ranks(ranks_path)})

    @F.pandas_udf("tokens long, profile binary")
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = kept_in_worker(shared.value, "counter", lambda: TokenCounter(shared.value["ranks"]))
        for texts in batches:
            rows = [(len(ids), topic_vector(ids).tobytes()) for ids in (counter.ids(text or "") for text in texts)]
            yield pd.DataFrame(rows, columns=["tokens", "profile"])

    return measures(text)


def _relative(profiles: pd.Series, langs: pd.Series, means: dict) -> np.ndarray:
    """Unpacked profiles less the mean of their language."""
    rows = np.frombuffer(b"".join(profiles), np.float32).reshape(-1, BUCKETS).astype(np.float64)
    zero = np.zeros(BUCKETS)
    return rows - np.array([means.get(lang, zero) for lang in langs]).reshape(-1, BUCKETS)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _means(profiles: DataFrame, means: dict, centres: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Mean relative profile of all documents of each language, or of each nearest centre if there are centres.

    Every task sums its own documents, so only one row per task and group is shuffled.
    """

    def summed(batches):
        sums = {}
        for batch in batches:
            rows = _relative(batch["profile"], batch["lang"], means)
            keys = batch["lang"].to_numpy() if centres is None else _nearest(rows, centres).astype(str)
            for key in pd.unique(keys):
                own = rows[keys == key]
                n, total = sums.get(key, (0, 0.0))
                sums[key] = n + len(own), total + own.sum(axis=0)
        if sums:
            yield pd.DataFrame({"key": list(sums), "n": [n for n, _ in sums.values()], "total": [t for _, t in sums.values()]})

    parts = profiles.select("lang", "profile").mapInPandas(summed, "key string, n long, total array<double>")
    cells = parts.select("key", "n", F.posexplode("total").alias("bucket", "value")).groupBy("key", "bucket")
    found = {}
    for key, bucket, mean in cells.agg(F.sum("value") / F.sum("n")).collect():
        found.setdefault(key, np.zeros(BUCKETS))[bucket] = mean
    return found


def fit_topics(profiles: DataFrame, topics: int = TOPICS, seed: int = 5) -> tuple[dict, np.ndarray]:
    """Language means and topic centres of all ``profiles (doc_id, lang, profile)``.

    Texts are taken relative to the mean of their language, so a topic is not just a language. The
    first centres are documents chosen by the hash of their id.
    """
    means = _means(profiles, {})
    first = profiles.orderBy(F.xxhash64("doc_id", F.lit(seed)), "profile").limit(topics).select("lang", "profile").toPandas()
    if first.empty:
        return means, np.zeros((1, BUCKETS))
    centres = _relative(first["profile"], first["lang"], means)
    for _ in range(15):
        moved = _means(profiles, means, centres)
        before, centres = centres, np.array([moved.get(str(k), c) for k, c in enumerate(centres)])
        if np.allclose(before, centres, rtol=0, atol=1e-12):
            break
    return means, centres


def topic_of(profile: Column, lang: Column, means: dict, centres: np.ndarray) -> Column:
    """Number of the topic centre nearest to a profile."""

    @F.pandas_udf("int")
    def nearest(profiles: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series(_nearest(_relative(profiles, langs, means), centres).astype(np.int32))

    return nearest(profile, lang)


def tempered_targets(cells: DataFrame, margin: str, power: float = 0.7) -> DataFrame:
    """Target shares proportional to the present shares to a power below 1: small groups gain."""
    return cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def _fitted_at_once(cells: pd.DataFrame, goals: dict[str, pd.DataFrame], rounds: int, tolerance: float) -> pd.DataFrame:
    """The rounds of :func:`raked` over cells held in memory."""
    cells = cells.dropna(subset=list(goals))
    weight = cells["tokens"].to_numpy(float)
    margins = []
    for margin, goal in goals.items():
        place, values = pd.factorize(cells[margin])
        margins.append((place, goal.set_index(margin)["goal"].reindex(values).fillna(0.0).to_numpy(float)))
    for _ in range(rounds):
        worst = 0.0
        for place, goal in margins:
            has = np.bincount(place, weight, minlength=len(goal))
            factor = np.divide(goal, has, out=np.zeros(len(goal)), where=has > 0)[place]
            weight = weight * factor
            worst = max(worst, np.abs(factor - 1)[weight > 0].max(initial=0.0))
        if worst <= tolerance:
            break
    return cells.assign(weight=weight)


def raked(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with ``weight``, their token weights after iterative proportional fitting.

    ``targets`` has a table ``value of the margin, share`` per margin; shares need no common scale. A round
    scales to each margin in turn and stops once no margin is off by more than ``tolerance``, or
    after ``rounds`` (targets that contradict each other never agree). Cells of a value without a target get weight 0.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    goals = {}
    for margin, shares in targets.items():
        present = shares.join(cells.where("tokens > 0").select(margin).distinct(), margin, "left_semi")
        whole = present.agg(F.sum("share")).first()[0] or 1
        goals[margin] = settled(present.select(margin, (F.col("share") * total / whole).alias("goal")), "mix-goals")
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    if cells.count() <= FEW_CELLS:
        found = _fitted_at_once(cells.toPandas(), {m: goal.toPandas() for m, goal in goals.items()}, rounds, tolerance)
        return settled(cells.sparkSession.createDataFrame(found, fitted.schema), "mix-cells")
    for _ in range(rounds):
        off = F.lit(0.0)
        for margin, goal in goals.items():
            sums = fitted.groupBy(margin).agg(F.sum("weight").alias("has"))
            factor = sums.join(goal, margin, "left").select(margin, F.coalesce(F.try_divide("goal", "has"), F.lit(0.0)).alias(f"{margin}_factor"))
            fitted = fitted.join(factor, margin).withColumn("weight", F.col("weight") * F.col(f"{margin}_factor"))
            off = F.greatest(off, F.when(F.col("weight") > 0, F.abs(F.col(f"{margin}_factor") - 1)).otherwise(0.0))
        fitted = settled(fitted.withColumn("off", off).drop(*[f"{m}_factor" for m in goals]), "mix-cells")
        worst = fitted.agg(F.max("off")).first()[0] or 0
        fitted = fitted.drop("off")
        if worst <= tolerance:
            break
    return fitted


def mixed(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float = 0.7, seed: int = 1
) -> DataFrame:
    """``doc_id, source, lang, topic, tokens, keep_chance, kept`` for every row of ``docs``.

    The kept documents hold about ``budget`` of all tokens, in the target shares of source,
    language and topic (by default the present ones to the power 0.7). Tokens are
    those of the default byte-pair vocabulary. A cell that would need more than it has is kept whole and the
    rest of the budget spreads over the others. Whether a document is kept depends on the hash of
    its ``doc_id`` and ``seed`` alone. A NULL source or language is a value of its own, and NULL and
    empty texts are kept with the chance of their cell.
    """
    named = [F.coalesce(docs[m].cast("string"), F.lit("")).alias(m) for m in MARGINS[:2]]
    both = measured(docs.sparkSession, docs["text"], bpe.default_ranks_path())
    profiles = settled(docs.select(docs["doc_id"], *named, both.alias("m")).select("doc_id", *MARGINS[:2], "m.*"), "mix-profiles")
    topic = topic_of(F.col("profile"), F.col("lang"), *fit_topics(profiles))
    placed = settled(profiles.select("doc_id", "source", "lang", topic.alias("topic"), "tokens"), "mix-documents")
    cells = settled(placed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    fitted = raked(cells, targets or {m: settled(tempered_targets(cells, m), "mix-targets") for m in MARGINS})
    chances = settled(_with_chances(fitted, budget), "mix-chances")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    found = placed.join(chances.select(*MARGINS, "keep_chance"), list(MARGINS))
    return found.select("doc_id", "source", "lang", "topic", "tokens", "keep_chance", (drawn < F.col("keep_chance")).alias("kept"))


def _with_chances(fitted: DataFrame, budget: float) -> DataFrame:
    """Chance of each cell: its weight by its tokens times the scale that fills the budget, at most 1."""
    tokens, weight = F.col("tokens").cast("double"), F.col("weight")
    total, high = fitted.agg(F.sum(tokens), F.max(F.when(weight > 0, tokens / weight))).first()
    low, high = 0.0, high or 1.0
    for _ in range(3):  # each pass narrows the scale by a factor of 64
        scales = np.linspace(low, high, 65)
        each = fitted.select(tokens.alias("tokens"), "weight", F.posexplode(F.lit(scales.tolist())).alias("k", "scale"))
        sizes = dict(each.groupBy("k").agg(F.sum(F.least("tokens", F.col("weight") * F.col("scale")))).collect())
        above = next((k for k in range(65) if (sizes.get(k) or 0) >= budget * (total or 0)), 64)
        low, high = float(scales[max(0, above - 1)]), float(scales[above])
    # Cells without tokens hold only empty texts; they are kept like the corpus at large.
    chance = F.when(tokens == 0, F.lit(budget)).otherwise(F.least(F.lit(1.0), weight * high / tokens))
    return fitted.withColumn("keep_chance", chance)


def mixture(docs: DataFrame, budget: float = 0.7, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` that :func:`mixed` keeps; rows without ``doc_id`` share one draw."""
    left_out = settled(mixed(docs, budget=budget, seed=seed).where("not kept").select("doc_id").distinct(), "mix-left-out")
    left_out = sized(left_out.withColumnRenamed("doc_id", "_left_out"))
    return docs.join(left_out, docs["doc_id"].eqNullSafe(left_out["_left_out"]), "left_anti")
