"""Job 1's statistics with subtotals, and traits that go together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.eras import era_of
from marquee.functions.text import split_tabs
from marquee.layout import GENRES_FIELD, JOB1
from marquee.operators.stats import STATS_COLUMNS
from marquee.operators.validate import kept_lines
from marquee.session import materialize


def parts_of(text: Column | str) -> Column:
    """The distinct non-empty parts of a field between ``|`` characters."""
    return F.array_distinct(F.filter(F.split(text, "[|]"), lambda part: part != ""))


def era_genre_cube(lines: DataFrame) -> DataFrame:
    """Job 1's statistics per era, language and genre with every subtotal, which has NULL for all values.

    A line counts in each of its genres, and once where genre is NULL; a line without a genre has the genre ``''``. Lines are
    reduced to one row per combination first, so the subtotals only add up those.
    """
    genres = parts_of(F.get(split_tabs("value"), F.lit(GENRES_FIELD)))
    genres = F.when(F.size(genres) == 0, F.array(F.lit(""))).otherwise(genres)
    kept = kept_lines(lines, JOB1).select(era_of("year").alias("era"), "language", "year", "vote", "revenue", F.explode(F.array_append(genres, F.lit(None))).alias("genre"))
    measure = {c: F.when(~F.isnan(c), F.col(c)) for c in ("vote", "revenue")}
    extrema = {f"{c}_{end}": getattr(F, end) for c in measure for end in ("min", "max")}
    cells = kept.groupBy("era", "language", "genre").agg(
        F.count("*").alias("n"), F.sum("year").alias("years"), *[pick(measure[name.split("_")[0]]).alias(name) for name, pick in extrema.items()]
    )
    # A genre of NULL is a value here already, the line itself; only eras and languages are still to be summed up.
    sets = [["era", "language", "genre"], ["era", "genre"], ["language", "genre"], ["genre"]]
    cube = cells.groupingSets(sets, "era", "language", "genre").agg(
        F.sum("n").alias("n_movies"), (F.sum("years") / F.sum("n")).alias("year_avg"), *[pick(name).alias(name) for name, pick in extrema.items()]
    )
    return cube.select("era", "language", "genre", "n_movies", *STATS_COLUMNS)


def _labelled(name: str) -> Callable[[Column], Column]:
    return lambda part: F.concat(F.lit(f"{name}:"), part)


def frequent_trait_sets(movies: DataFrame, share: int = 200) -> DataFrame:
    """Sets of two or more traits that at least one in ``share`` of the current ``movies`` have together.

    Traits are a movie's era, language, genres, production companies and countries. ``lift`` says how many times
    more often the set occurs than it would if its traits were independent.
    """
    named = [F.array(F.concat(F.lit("era:"), era_of("release_year"))), F.array(F.concat(F.lit("language:"), "original_language"))]
    for name, field in (("genre", "genres"), ("company", "production_companies"), ("country", "production_countries")):
        named.append(F.transform(parts_of(field), _labelled(name)))
    traits = materialize(movies.select(F.concat(*named).alias("traits")))
    total = traits.count()
    least = max(1, -(-total // share))
    # Half a movie below the bound, so that rounding never lifts it.
    found = FPGrowth(itemsCol="traits", minSupport=max(0.0, (least - 0.5) / max(1, total))).fit(traits).freqItemsets
    found = materialize(found.select(F.sort_array("items").alias("traits"), F.col("freq").alias("n_movies")))
    # Each movie has a bounded share of the frequent traits, so single ones number in the thousands at most.
    single = found.where(F.size("traits") == 1).select(F.col("traits")[0].alias("trait"), (F.col("n_movies") / F.lit(total)).alias("alone"))
    sets = found.where(F.size("traits") > 1)
    chance = sets.select("traits", "n_movies", F.explode("traits").alias("trait")).join(single, "trait").groupBy("traits", "n_movies").agg(F.product("alone").alias("chance"))
    return chance.select("traits", "n_movies", (F.col("n_movies") / F.lit(total) / F.col("chance")).alias("lift"))
