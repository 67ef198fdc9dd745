"""Joins over the scan catalog: labels, interval and as-of pairing, path fields, incremental runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def seconds_between(later: str, earlier: str) -> Column:
    """Signed fractional seconds ``later - earlier`` for two timestamps (with or without zone)."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / 1e6


def within_interval(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                    max_seconds: float = SECONDS_PER_DAY) -> DataFrame:
    """Interval join: rows of the same ``key`` whose times are at most ``max_seconds`` apart, inclusive.

    Each right row is copied to the calendar days its window can reach and the
    sides are equi-joined on (key, day), so a child with years of data only
    compares rows of neighbouring days instead of all pairs.
    """
    reach = int(-(-max_seconds // SECONDS_PER_DAY))
    r = right.withColumn("__day", F.explode(F.sequence(F.date_sub(F.to_date(right_time), reach),
                                                       F.date_add(F.to_date(right_time), reach))))
    l = left.withColumn("__day", F.to_date(left_time))
    gap = F.abs(seconds_between(left_time, right_time))
    return l.join(r, [key, "__day"]).filter(gap <= max_seconds).drop("__day")


def nearest_measure(left: DataFrame, right: DataFrame, key: str, time: str, order: str) -> DataFrame:
    """Each left row with the right row of its ``key`` nearest in ``time``, however far, as the struct ``nearest``.

    Equal distances go to the earlier right row, equal times to the one with the smaller
    ``order``; left rows without any right row are dropped.  Rows are scanned per key and
    day.  A day without an earlier or later right row looks into a table of each day's first
    and last one, so a key with very many rows is spread over its days.
    """
    right = right.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    row = F.struct(*[F.col(c) for c in right.columns])
    r = right.groupBy(key, time).agg(F.min_by(row, order).alias("r")).withColumn("day", F.to_date(time))
    l = left.filter(F.col(time).isNotNull()).select(key, time, F.to_date(time).alias("day"), F.struct(*left.columns).alias("l"))
    rows = l.unionByName(r, allowMissingColumns=True)
    day = Window.partitionBy(key, "day").orderBy(time, F.col("l").isNotNull())
    rows = rows.select(key, time, "day", "l", F.last("r", True).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
                       F.first("r", True).over(day.rowsBetween(0, Window.unboundedFollowing)).alias("after")).filter("l is not null")
    days = (r.groupBy(key, "day").agg(F.min_by("r", time).alias("first"), F.max_by("r", time).alias("last"))
            .unionByName(l.select(key, "day").distinct(), allowMissingColumns=True)
            .groupBy(key, "day").agg(F.first("first", True).alias("first"), F.first("last", True).alias("last")))
    over = Window.partitionBy(key).orderBy("day")
    days = days.select(key, "day", F.last("last", True).over(over.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                       F.first("first", True).over(over.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    rows = rows.join(days, [key, "day"]).select(time, "l", F.coalesce("before", "earlier").alias("before"),
                                                F.coalesce("after", "later").alias("after"))
    to_before = seconds_between(time, f"before.{time}")
    to_after = seconds_between(f"after.{time}", time)
    near = F.when(F.col("after").isNull() | (to_before <= to_after), F.col("before")).otherwise(F.col("after"))
    return rows.select("l.*", near.alias("nearest")).filter("nearest is not null")


def nearest_in_time(depth: DataFrame, colour: DataFrame, group: str = "scan_id",
                    clock: str = "device_seconds") -> DataFrame:
    """As-of join in both directions: each depth row gets the colour row of its group nearest on ``clock``.

    Equal distances go to the later colour row (larger clock, then larger id).
    Both sides are unioned and scanned by two window passes over each group,
    forward for the latest colour row at or before and backward for the
    earliest at or after, so no pairs are formed.
    """
    d = depth.select(F.col(group), F.col(clock).alias("__t"), F.col("artifact_id").alias("depth_artifact_id"),
                     F.lit(None).cast("struct<t:double,id:bigint>").alias("__c"), F.lit(1).alias("__kind"))
    c = colour.select(F.col(group), F.col(clock).alias("__t"), F.lit(None).cast("bigint").alias("depth_artifact_id"),
                      F.struct(F.col(clock).alias("t"), F.col("artifact_id").alias("id")).alias("__c"),
                      F.lit(0).alias("__kind"))
    u = d.unionByName(c)
    fwd = (Window.partitionBy(group).orderBy(F.col("__t").asc(), F.col("__kind").asc(), F.col("__c.id").asc())
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bwd = (Window.partitionBy(group).orderBy(F.col("__t").desc(), F.col("__kind").asc(), F.col("__c.id").asc())
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = (u.withColumn("__prev", F.last("__c", ignorenulls=True).over(fwd))
         .withColumn("__next", F.last("__c", ignorenulls=True).over(bwd))
         .filter(F.col("__kind") == 1))
    dp = F.col("__t") - F.col("__prev.t")
    dn = F.col("__next.t") - F.col("__t")
    pick = (F.when(F.col("__prev").isNull(), F.col("__next"))
            .when(F.col("__next").isNull(), F.col("__prev"))
            .when(dn <= dp, F.col("__next")).otherwise(F.col("__prev")))
    return (u.withColumn("__pick", pick).filter(F.col("__pick").isNotNull())
            .select("depth_artifact_id", F.col("__pick.id").alias("rgb_artifact_id"), group,
                    (F.col("__pick.t") - F.col("__t")).alias("gap_seconds")))


def path_fields(path: Column) -> list[Column]:
    """root, kind, qr_code, epoch_ms, path_scan_type and frame_index from an artifact file path."""
    name = F.element_at(F.split(path, "/"), -1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    parts = F.split(stem, "_")
    part = lambda i: F.get(parts, i)
    return [F.split_part(path, F.lit("/"), F.lit(1)).alias("root"),
            part(0).alias("kind"), part(1).alias("qr_code"),
            part(2).try_cast("bigint").alias("epoch_ms"),
            part(3).try_cast("int").alias("path_scan_type"),
            part(4).try_cast("int").alias("frame_index")]


def sample_path(qr: Column, scan_type: Column, scan_id: Column, captured_at: Column, order: Column) -> Column:
    """Training-sample path ``scans/<qr>/<type>/pc_<scan>_<time>_<type>_<order:03d>``."""
    time_text = F.translate(F.date_format(captured_at, "yyyy-MM-dd HH:mm:ss.SSSSSS"), " :.", "---")
    return F.concat(F.lit("scans/"), qr, F.lit("/"), scan_type.cast("string"), F.lit("/pc_"),
                    scan_id.cast("string"), F.lit("_"), time_text, F.lit("_"), scan_type.cast("string"),
                    F.lit("_"), F.format_string("%03d", order))


def moved_path(path: Column, old: str, new: str) -> Column:
    """``path`` with the storage prefix ``old`` replaced by ``new``; other paths stay as they are."""
    return F.when(path.startswith(old), F.concat(F.lit(new), F.substr(path, F.lit(len(old) + 1)))).otherwise(path)


def pair_by_name(files: DataFrame, path: str = "file_path") -> DataFrame:
    """Pair ``depth_<stem>.depth`` with ``rgb_<stem>.jpg`` files of the same folder (equi-join on folder and stem)."""
    folder = F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)
    name = F.element_at(F.split(F.col(path), "/"), -1)
    kind = F.regexp_extract(name, r"^([a-z]+)_", 1)
    stem = F.regexp_extract(name, r"^[a-z]+_(.*)\.[^.]*$", 1)
    f = files.select(F.col(path).alias("__p"), folder.alias("folder"), kind.alias("kind"), stem.alias("stem"))
    d = f.filter(F.col("kind") == "depth").select("folder", "stem", F.col("__p").alias("depth_path"))
    c = f.filter(F.col("kind") == "rgb").select("folder", "stem", F.col("__p").alias("rgb_path"))
    return d.join(c, ["folder", "stem"])


def time_fields(df: DataFrame, epoch_ms: str | None = None, image_name: str | None = None,
                time_col: str | None = None, age_col: str | None = None) -> DataFrame:
    """Add time fields: a timestamp from epoch milliseconds, device seconds parsed from an image
    name (``..._<seconds>.<ext>``), a calendar date, and whole years of age (age_days // 365)."""
    out = df
    if epoch_ms:
        out = out.withColumn("epoch_time", F.timestamp_millis(F.col(epoch_ms).cast("long")))
    if image_name:
        out = out.withColumn("device_seconds",
                             F.regexp_extract(F.col(image_name), r"_([0-9]+(?:\.[0-9]+)?)\.[^._]+$", 1).try_cast("double"))
    if time_col:
        out = out.withColumn("calendar_date", F.to_date(F.col(time_col)))
    if age_col:
        out = out.withColumn("age_years", F.floor(F.col(age_col) / 365).cast("int"))
    return out
