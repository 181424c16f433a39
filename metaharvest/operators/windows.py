"""Harvest time windows.

A harvest run cuts ``[start_date, end_date]`` into consecutive half-open
windows of its page size.  Boundaries are ``b0 = start_date`` and
``b(i+1) = b(i) + page_size``; only boundaries up to ``end_date`` count, so
a partial tail after the last boundary is not a window.  Month steps add
calendar months to the *previous* boundary and clamp the day to the end of
the month, so the clamping accumulates (Jan 31, Feb 29, Mar 29, ...).

Windows are generated as rows (``sequence`` + ``posexplode``); records are
assigned to them arithmetically and then checked with an equi-join on
``(run_id, window_no)``, so no range join and no per-run task is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Interval literal of a page size: a count and a unit.
PAGE_SIZE_PATTERN = r"^\s*(\d+)\s*([a-z]+)\s*$"
# Units with a fixed length, in seconds.
FIXED_UNITS = {
    "second": 1, "seconds": 1, "sec": 1, "secs": 1,
    "minute": 60, "minutes": 60, "min": 60, "mins": 60,
    "hour": 3600, "hours": 3600,
    "day": 86400, "days": 86400,
    "week": 604800, "weeks": 604800,
}
# Calendar units, in months.
MONTH_UNITS = {"month": 1, "months": 1, "mon": 1, "mons": 1, "year": 12, "years": 12}


def _unit_map(mapping: dict) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def with_page_size(runs: DataFrame, page_size: str = "page_size") -> DataFrame:
    """Add ``step_seconds`` (fixed units) or ``step_months`` (calendar units).

    Unknown units or a zero count leave both null, and such a run has no
    windows.
    """
    text = F.lower(F.col(page_size))
    count = F.regexp_extract(text, PAGE_SIZE_PATTERN, 1)
    unit = F.regexp_extract(text, PAGE_SIZE_PATTERN, 2)
    n = F.when(count != "", count.cast("long"))
    n = F.when(n > 0, n)
    return runs.withColumn("step_seconds", n * _unit_map(FIXED_UNITS)[unit]).withColumn(
        "step_months", n * _unit_map(MONTH_UNITS)[unit]
    )


def _micros_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", a, b)


def _months_between(a: Column, b: Column) -> Column:
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def harvest_windows(runs: DataFrame, start: str = "start_date", end: str = "end_date", tail: bool = False) -> DataFrame:
    """One row per window of every run with ``start <= end``.

    Input needs ``run_id``, ``page_size`` and the bounds; output keeps all
    run columns and adds ``window_no`` (from 1), ``window_from`` and
    ``window_until``.  With ``tail``, a shorter last window covers the rest
    of the range.
    """
    runs = with_page_size(runs).where(F.col(start) <= F.col(end))
    s, e = F.col(start), F.col(end)
    step_us = F.col("step_seconds") * F.lit(1_000_000)

    fixed = runs.where(F.col("step_seconds").isNotNull())
    count = _micros_between(s, e) / step_us
    count = (F.ceil(count) if tail else F.floor(count)).cast("long")
    fixed = fixed.withColumn("_n", count).where(F.col("_n") >= 1)
    fixed = fixed.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
    fixed = fixed.withColumn("window_from", F.timestamp_add("MICROSECOND", F.col("_i") * step_us, s))
    fixed = fixed.withColumn("window_until", F.timestamp_add("MICROSECOND", (F.col("_i") + 1) * step_us, s))

    monthly = runs.where(F.col("step_months").isNotNull())
    bound = F.floor(_months_between(s, e) / F.col("step_months")) + 1
    monthly = monthly.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), bound)))
    first_of_month = F.add_months(F.trunc(s, "MM"), (F.col("_i") * F.col("step_months")).cast("int"))
    month_end = F.dayofmonth(F.last_day(first_of_month))
    clamp = F.when(F.col("_i") == 0, F.dayofmonth(s)).otherwise(F.least(F.dayofmonth(s), month_end))
    running = Window.partitionBy("run_id").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    monthly = monthly.withColumn("_day", F.min(clamp).over(running))
    time_of_day = s - F.date_trunc("DAY", s)
    boundary = F.make_date(F.year(first_of_month), F.month(first_of_month), F.col("_day")).cast("timestamp_ntz") + time_of_day
    monthly = monthly.withColumn("_b", boundary)
    nxt = Window.partitionBy("run_id").orderBy("_i")
    monthly = monthly.withColumn("window_from", F.col("_b")).withColumn("window_until", F.lead("_b").over(nxt))
    monthly = monthly.where(F.col("window_until").isNotNull())
    monthly = monthly.where(F.col("window_from") < e) if tail else monthly.where(F.col("window_until") <= e)

    cols = runs.columns + ["window_no", "window_from", "window_until"]
    out = fixed.unionByName(monthly, allowMissingColumns=True)
    if tail:
        out = out.withColumn("window_until", F.least("window_until", e))
    return out.withColumn("window_no", (F.col("_i") + 1).cast("int")).select(*cols)


def assign_windows(rows: DataFrame, windows: DataFrame, ts: str = "ts") -> DataFrame:
    """Attach ``window_no`` / bounds to rows already joined to their run.

    ``rows`` must carry the run columns (``run_id``, bounds, steps); the
    window index is computed arithmetically (two candidates for month
    steps, where clamping can move a boundary back a few days) and checked
    against the generated windows with an equi-join.
    """
    s = F.col("start_date")
    t = F.col(ts)
    fixed_idx = F.floor(_micros_between(s, t) / (F.col("step_seconds") * F.lit(1_000_000)))
    month_idx = F.floor(_months_between(s, t) / F.col("step_months"))
    cand = F.when(F.col("step_seconds").isNotNull(), F.array(fixed_idx)).otherwise(
        F.array(month_idx, month_idx - 1)
    )
    rows = rows.where(t >= s).withColumn("_idx", F.explode(cand))
    rows = rows.withColumn("window_no", (F.col("_idx") + 1).cast("int")).drop("_idx")
    w = windows.select("run_id", "window_no", "window_from", "window_until")
    joined = rows.join(w, ["run_id", "window_no"])
    return joined.where((t >= F.col("window_from")) & (t < F.col("window_until")))
