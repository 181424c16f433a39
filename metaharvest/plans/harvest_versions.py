"""The versions of the local copy that each harvest run commits.

A run starts from the local records of its repository and commits one
version per window.  The versions are not rebuilt one by one: every row that
enters the copy changes its counts at one version, and the counts of a
version are the sum of all changes up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaharvest import session
from metaharvest.operators.latest import latest_by
from metaharvest.operators.windows import assign_windows, harvest_windows, with_page_size
from metaharvest.plans import harvest


def harvest_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, deleted rows and rows dated in the window of every version.

    Version 0 is the starting copy; every window, empty or not, adds one.  A
    keyed run replaces the row of an identifier even by an older one, a
    keyless run appends.
    """
    session.shared_dir(spark)
    runs = with_page_size(harvest.runs(spark, folder)).where("start_date <= end_date")
    windows = harvest_windows(harvest.runs(spark, folder))
    scope = runs.select("run_id", "repo_id", "keyed", "start_date", "end_date", "step_seconds", "step_months")
    start = harvest.local_copy(spark, folder).select("identifier", "repo_id", "deleted", "datestamp").join(scope, "repo_id")

    _, source = harvest.windowed_source(spark, folder)
    source = source.where("identifier is not null").select("run_id", "keyed", "identifier", "window_no", "ts", "change_id", "deleted").checkpoint()
    replacing = latest_by(source.where("keyed"), ["run_id", "identifier", "window_no"], ["ts", "change_id"])

    # A key has at most one row per window of its run.
    of_key = Window.partitionBy("run_id", "identifier").orderBy("version_no")
    own = ("run_id", "identifier", "deleted")
    keyed = start.where("keyed").select(*own, F.lit(0).alias("version_no")).unionByName(replacing.select(*own, F.col("window_no").alias("version_no")))
    before = F.lag(F.col("deleted").cast("long")).over(of_key)
    keyed = keyed.select(
        "run_id", "version_no",
        before.isNull().cast("long").alias("rows"),
        (F.col("deleted").cast("long") - F.coalesce(before, F.lit(0))).alias("deleted"),
        (F.col("version_no") > 0).cast("long").alias("dated"),
    )
    appended = start.where("not keyed").select("run_id", "deleted", F.lit(0).alias("version_no"))
    appended = appended.unionByName(source.where("not keyed").select("run_id", "deleted", F.col("window_no").alias("version_no")))
    appended = appended.select(
        "run_id", "version_no", F.lit(1).cast("long").alias("rows"), F.col("deleted").cast("long").alias("deleted"),
        (F.col("version_no") > 0).cast("long").alias("dated"),
    )
    # Rows of the starting copy dated in a window, unless replaced by then.
    replaced = replacing.groupBy("run_id", "identifier").agg(F.min("window_no").alias("replaced_in"))
    kept = assign_windows(start, windows, "datestamp").join(replaced, ["run_id", "identifier"], "left")
    kept = kept.where("replaced_in is null or replaced_in > window_no")
    none = F.lit(0).cast("long")
    kept = kept.select("run_id", F.col("window_no").alias("version_no"), none.alias("rows"), none.alias("deleted"), F.lit(1).cast("long").alias("dated"))

    changes = keyed.unionByName(appended).unionByName(kept).groupBy("run_id", "version_no").agg(*[F.sum(c).alias(c) for c in ("rows", "deleted", "dated")])
    no_time = F.lit(None).cast("timestamp_ntz")
    versions = runs.select("run_id", F.lit(0).alias("version_no"), no_time.alias("window_from"), no_time.alias("window_until"))
    versions = versions.unionByName(windows.select("run_id", F.col("window_no").alias("version_no"), "window_from", "window_until"))
    so_far = Window.partitionBy("run_id").orderBy("version_no").rowsBetween(Window.unboundedPreceding, 0)
    return versions.join(changes, ["run_id", "version_no"], "left").select(
        "run_id", "version_no", "window_from", "window_until",
        F.coalesce(F.sum("rows").over(so_far), none).alias("copy_rows"),
        F.coalesce(F.sum("deleted").over(so_far), none).alias("deleted_rows"),
        F.when(F.col("version_no") > 0, F.coalesce("dated", none)).alias("window_rows"),
    )
