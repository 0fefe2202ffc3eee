"""Release eras: buckets of the release year, as the jobs group and print them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.layout import ERA_BOUNDS, ERA_HEADINGS


def _check_bounds(bounds: Sequence[int]) -> list[int]:
    bounds = [int(b) for b in bounds]
    if not bounds:
        raise ValueError("at least one era bound is needed")
    if any(a >= b for a, b in zip(bounds, bounds[1:])):
        raise ValueError(f"era bounds must be strictly ascending: {bounds}")
    return bounds


def era_of(year: Column | str, bounds: Sequence[int] = ERA_BOUNDS) -> Column:
    """Era number of ``year``: how many of the ascending ``bounds`` are <= year.

    With the default bounds, years up to 1949 are era 0 and 2000 on is era 5.
    Every int has an era; a NULL year has none.
    """
    year = F.col(year) if isinstance(year, str) else year
    bounds = _check_bounds(bounds)
    chain = F.when(year < bounds[0], F.lit(0))
    for i, bound in enumerate(bounds[1:], start=1):
        chain = chain.when(year < bound, F.lit(i))
    return F.when(year.isNotNull(), chain.otherwise(F.lit(len(bounds))))


def folded_era(era: Column | str, n: int) -> Column:
    """Era number folded modulo ``n``, merging eras that share a remainder."""
    if n <= 0:
        raise ValueError("the fold must be a positive number of eras")
    era = F.col(era) if isinstance(era, str) else era
    return F.pmod(era, F.lit(n)).cast("int")


def era_heading(era: Column | str) -> Column:
    """Display heading of an era 0 to 5; NULL for any other value."""
    era = F.col(era) if isinstance(era, str) else era
    headings = F.array(*[F.lit(h) for h in ERA_HEADINGS])
    return F.try_element_at(headings, era + F.lit(1))


def era_numbers(bounds: Sequence[int] = ERA_BOUNDS) -> Column:
    """Array of every era number for ``bounds``, for listing empty eras."""
    return F.sequence(F.lit(0), F.lit(len(_check_bounds(bounds))))
