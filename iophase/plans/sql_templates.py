"""DuckDB statements of the distribution rules, used to test the Spark plans.

They state the rules as plainly as possible (a full ``row_number`` per group),
sharing nothing with the distributed algorithm. Views named after the trace
tables (``phases``, ``patterns``, ...) must exist in the DuckDB connection.
"""

from __future__ import annotations


def summary_sql(values: str, key: str | None = None, keys_from: str | None = None) -> str:
    """Summary of ``values`` (a query giving column ``v``, plus ``key`` if grouped).

    With ``keys_from`` (a query giving ``key``), every key appears, n = 0 when empty;
    with no key, one row always appears.
    """
    k = key or "g"
    vals = values if key else f"SELECT 0 AS g, v FROM ({values})"
    base = keys_from if key and keys_from else (
        f"SELECT DISTINCT {k} FROM vals" if key else "SELECT 0 AS g")
    out_key = f"base.{k}, " if key else ""
    return f"""
WITH vals AS ({vals}),
ranked AS (SELECT {k}, v, row_number() OVER (PARTITION BY {k} ORDER BY v) - 1 AS pos FROM vals),
stats AS (SELECT {k}, count(*) AS n, min(v) AS min_value, max(v) AS max_value,
                 CAST(sum(v) AS DOUBLE) / count(*) AS avg_value FROM vals GROUP BY {k}),
posn AS (SELECT *,
  CASE WHEN n % 2 = 1 THEN n // 4 WHEN n = 2 THEN 0 ELSE n // 4 - 1 END AS q1a,
  CASE WHEN n % 2 = 1 THEN n // 4 WHEN n = 2 THEN 0 ELSE n // 4 END AS q1b,
  CASE WHEN n % 2 = 1 THEN n // 2 ELSE n // 2 - 1 END AS mda,
  n // 2 AS mdb,
  CASE WHEN n % 2 = 1 THEN (3 * n) // 4 WHEN n = 2 THEN 1 ELSE 3 * (n // 4) - 1 END AS q3a,
  CASE WHEN n % 2 = 1 THEN (3 * n) // 4 WHEN n = 2 THEN 1 ELSE 3 * (n // 4) END AS q3b
  FROM stats),
picked AS (
  SELECT p.{k}, p.n, p.min_value, p.max_value, p.avg_value,
    CAST((max(CASE WHEN pos = q1a THEN v END) + max(CASE WHEN pos = q1b THEN v END)) // 2 AS BIGINT) AS q1,
    CAST((max(CASE WHEN pos = mda THEN v END) + max(CASE WHEN pos = mdb THEN v END)) // 2 AS BIGINT) AS median,
    CAST((max(CASE WHEN pos = q3a THEN v END) + max(CASE WHEN pos = q3b THEN v END)) // 2 AS BIGINT) AS q3
  FROM posn p JOIN ranked r ON p.{k} = r.{k}
  GROUP BY p.{k}, p.n, p.min_value, p.max_value, p.avg_value)
SELECT {out_key}CAST(coalesce(picked.n, 0) AS BIGINT) AS n,
  CAST(picked.min_value AS BIGINT) AS min_value, CAST(picked.max_value AS BIGINT) AS max_value,
  picked.avg_value, picked.q1, picked.median, picked.q3
FROM ({base}) base LEFT JOIN picked ON base.{k} = picked.{k}
"""


def histogram_sql(values: str, key: str | None = None, bins: int = 10) -> str:
    """Equal-width histogram of ``values`` (column ``v``, plus ``key`` if grouped)."""
    k = key or "g"
    vals = values if key else f"SELECT 0 AS g, v FROM ({values})"
    out_key = f"grid.{k}, " if key else ""
    return f"""
WITH vals AS ({vals}),
b AS (SELECT {k}, min(v) AS mn, max(v) AS mx, count(*) AS total FROM vals GROUP BY {k}),
grid AS (SELECT {k}, mn, mx, total,
           unnest(range(0, CASE WHEN mx = mn THEN 1 ELSE {bins} END)) AS bin FROM b),
cnt AS (SELECT vals.{k},
          CASE WHEN b.mx = b.mn THEN 0
               ELSE least(((vals.v - b.mn) * {bins}) // (b.mx - b.mn), {bins - 1}) END AS bin,
          count(*) AS n
        FROM vals JOIN b ON vals.{k} = b.{k} GROUP BY 1, 2)
SELECT {out_key}CAST(grid.bin AS INTEGER) AS bin,
  CASE WHEN mx = mn THEN CAST(mn AS DOUBLE)
       ELSE CAST(mn AS DOUBLE) + (grid.bin * (CAST(mx AS DOUBLE) - CAST(mn AS DOUBLE))) / {bins} END AS lo,
  CASE WHEN mx = mn OR grid.bin + 1 >= {bins} THEN CAST(mx AS DOUBLE)
       ELSE CAST(mn AS DOUBLE) + ((grid.bin + 1) * (CAST(mx AS DOUBLE) - CAST(mn AS DOUBLE))) / {bins} END AS hi,
  CAST(coalesce(cnt.n, 0) AS BIGINT) AS n,
  coalesce(cnt.n, 0) * 100.0 / total AS pct
FROM grid LEFT JOIN cnt ON grid.{k} = cnt.{k} AND grid.bin = cnt.bin
"""
