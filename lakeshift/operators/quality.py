"""Named data-quality rules.

A row passes only if every rule is TRUE; NULL fails.  Rules are SQL predicates
over the cleaned columns, so they run after defaults are filled.  One row can
count against several rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _passes(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


def expect_or_drop(df: DataFrame, name: str, predicate: str) -> DataFrame:
    """Drop rows that fail one named rule."""
    return expect_all_or_drop(df, {name: predicate})


def expect_all_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Drop rows that fail any of the named rules."""
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & _passes(predicate)
    return df.where(cond)


def observe_failures(df: DataFrame, rules: Mapping[str, str], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule failure counts that fill in when ``df`` is computed."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("checked")] + [
        F.count_if(~_passes(p)).alias(rule) for rule, p in rules.items()
    ]
    return df.observe(obs, *metrics), obs


def failure_counts(df: DataFrame, rules: Mapping[str, str], feed: str) -> DataFrame:
    """One row per rule: ``feed``, ``rule``, ``checked`` rows and ``failed`` rows.

    One pass over ``df``: a single aggregate with one ``count_if`` per rule,
    then unpivoted.
    """
    names = list(rules)
    agg = df.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(~_passes(rules[r])).alias(f"_f{i}") for i, r in enumerate(names)],
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"_f{i}").alias("failed")) for i, r in enumerate(names)])
    )
    return agg.select(F.lit(feed).alias("feed"), F.col("checked"), stacked).select(
        "feed", "rule", F.col("checked").cast("bigint"), F.col("failed").cast("bigint")
    )
