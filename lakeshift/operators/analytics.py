"""Standings, dominance rankings and yearly trends, for any entity column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def standings(
    results: DataFrame,
    group_cols: Sequence[str],
    season_col: str = "race_year",
    points_col: str = "points",
    position_col: str = "position",
) -> DataFrame:
    """Season totals and rank per group.

    ``total_points`` ignores NULL points (NULL when all are NULL); ``wins``
    counts rows with position 1.  Rank within the season is by points then
    wins, both descending; ties share a rank and leave a gap; a NULL total
    ranks last.  NULL group values form one group.
    """
    totals = results.groupBy(season_col, *group_cols).agg(
        F.sum(F.col(points_col).cast("bigint")).alias("total_points"),
        F.count_if(F.col(position_col) == 1).cast("bigint").alias("wins"),
    )
    order = Window.partitionBy(season_col).orderBy(F.col("total_points").desc_nulls_last(), F.col("wins").desc())
    return totals.withColumn("rank", F.rank().over(order).cast("int"))


def dominance(
    scored: DataFrame,
    entity: str,
    min_rows: int,
    points_col: str = "calculated_points",
    season_col: str = "race_year",
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Finishes, points and mean points per entity with at least ``min_rows`` rows.

    With ``years`` the rows are first limited to that inclusive season range,
    and the threshold applies within it.
    """
    rows = scored if years is None else scored.where(F.col(season_col).between(years[0], years[1]))
    return (
        rows.groupBy(entity)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum(F.col(points_col).cast("bigint")).alias("total_points"),
            F.avg(points_col).alias("avg_points"),
        )
        .where(F.col("total_races") >= min_rows)
    )


def dominance_by_eras(
    scored: DataFrame,
    entity: str,
    min_rows: int,
    eras: Sequence[tuple[int, int]],
    points_col: str = "calculated_points",
    season_col: str = "race_year",
) -> DataFrame:
    """:func:`dominance` for each era, tagged with ``era_start`` and ``era_end``.

    One scan: each row is tagged with every era that contains its season (eras
    may overlap, so a row can count in two), then one aggregate per era and
    entity; the threshold applies within the era.
    """
    bounds = F.array(*[F.struct(F.lit(a).alias("era_start"), F.lit(b).alias("era_end")) for a, b in eras])
    season = F.col(season_col)
    tagged = scored.select(
        entity, points_col,
        F.explode(F.filter(bounds, lambda e: season.between(e["era_start"], e["era_end"]))).alias("_era"),
    )
    return (
        tagged.groupBy(F.col("_era.era_start").alias("era_start"), F.col("_era.era_end").alias("era_end"), entity)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum(F.col(points_col).cast("bigint")).alias("total_points"),
            F.avg(points_col).alias("avg_points"),
        )
        .where(F.col("total_races") >= min_rows)
    )


def ranked_dominance(scored: DataFrame, entity: str, min_rows: int, rank_col: str, **kwargs) -> DataFrame:
    """:func:`dominance` plus a rank by mean points among the kept groups.

    The rank is a global window, which runs in one partition; it only ever sees
    the aggregated groups (one row per entity), never the raw rows.
    """
    kept = dominance(scored, entity, min_rows, **kwargs)
    return kept.withColumn(rank_col, F.rank().over(Window.orderBy(F.col("avg_points").desc())).cast("int"))


def yearly_trend(
    scored: DataFrame,
    entity: str,
    min_rows: int,
    top_k: int,
    points_col: str = "calculated_points",
    season_col: str = "race_year",
) -> DataFrame:
    """Per season, finishes, points and mean points of the all-time top ``top_k``.

    The top entities are those ranked ``<= top_k`` by :func:`ranked_dominance`
    (ties may keep more).  A semi join keeps their rows; a NULL entity never
    matches.
    """
    top = ranked_dominance(scored, entity, min_rows, "_rank", points_col=points_col).where(F.col("_rank") <= top_k)
    rows = scored.join(top.select(entity), entity, "left_semi")
    return rows.groupBy(season_col, entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(F.col(points_col).cast("bigint")).alias("total_points"),
        F.avg(points_col).alias("avg_points"),
    )
