"""Small builders for the DuckDB SQL that states what the jobs compute.

The SQL is kept beside the jobs as test oracles: it restates each result
directly over the source tables, independently of the DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence


def same(cols: Sequence[str], a: str, b: str) -> str:
    """Null-safe equality of every column between aliases ``a`` and ``b``."""
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def row(cols: Sequence[str], alias: str | None = None) -> str:
    p = f"{alias}." if alias else ""
    return "row(" + ", ".join(p + c for c in cols) + ")"


def sequenced_versions(source: str, keys: Sequence[str], seq: Sequence[str], tracked: Sequence[str],
                       start_expr: str, start: str = "__START_AT", end: str = "__END_AT") -> str:
    """Type 2 versions of keyed, sequenced rows (greatest tracked values per sequence point)."""
    k, s = ", ".join(keys), ", ".join(seq)
    pick = ", ".join(f"{c} DESC NULLS LAST" for c in tracked)
    cols = ", ".join([*keys, *tracked])
    return f"""
WITH src AS ({source}),
pts AS (SELECT * FROM src QUALIFY row_number() OVER (PARTITION BY {k}, {s} ORDER BY {pick}) = 1),
m AS (SELECT *, lag({row(tracked)}) OVER (PARTITION BY {k} ORDER BY {s}) AS _pv FROM pts),
kept AS (SELECT * FROM m WHERE _pv IS NULL OR {row(tracked)} IS DISTINCT FROM _pv)
SELECT {cols}, {start_expr} AS {start},
       lead({start_expr}) OVER (PARTITION BY {k} ORDER BY {s}) AS {end}
FROM kept"""


def snapshot_versions(table: str, keys: Sequence[str], cols: Sequence[str], start: str, end: str,
                      version_col: str | None = None) -> str:
    """Type 2 versions from consecutive full snapshots of ``table`` (by ``file_date``).

    A version is a run of consecutive drops with the key present and equal
    values; it ends at the next drop, or stays open after the last one.
    """
    k = ", ".join(keys)
    c = ", ".join(cols)
    on = " AND ".join(f"x.{x} = g.{x}" for x in keys)
    version = (f", coalesce(e.i, g.first_i) - 1 AS {version_col}" if version_col else "")
    return f"""
WITH dates AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS i FROM (SELECT DISTINCT file_date FROM {table})),
s AS (SELECT DISTINCT t.*, dates.i FROM {table} t JOIN dates USING (file_date)),
m AS (SELECT *, lag(i) OVER w AS _pi, lag({row(cols)}) OVER w AS _pv FROM s WINDOW w AS (PARTITION BY {k} ORDER BY i)),
f AS (SELECT *, CASE WHEN _pi = i - 1 AND {row(cols)} IS NOT DISTINCT FROM _pv THEN 0 ELSE 1 END AS _new FROM m),
r AS (SELECT *, sum(_new) OVER (PARTITION BY {k} ORDER BY i) AS _run FROM f),
g AS (SELECT {k}, _run, min(i) AS first_i, max(i) AS last_i FROM r GROUP BY {k}, _run)
SELECT {", ".join("x." + y for y in [*keys, *cols])}, CAST(b.file_date AS TIMESTAMP) AS {start},
       CAST(e.file_date AS TIMESTAMP) AS {end}{version}
FROM g JOIN r x ON {on} AND x._run = g._run AND x.i = g.first_i
JOIN dates b ON b.i = g.first_i LEFT JOIN dates e ON e.i = g.last_i + 1"""
