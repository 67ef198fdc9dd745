"""Sampling and splitting jobs for training datasets.

Random choices are orderings by a seeded hash (``functions.ordering``), so runs
repeat for a seed, and exact split sizes come from positions computed bucket by
bucket rather than in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.ordering import global_position, range_position, seeded_hash, unit_uniform
from growthlens.operators import catalog as cat
from growthlens.session import checkpoint_root
from growthlens.sources import tables as t


def _frame_groups(spark: SparkSession, root: str) -> DataFrame:
    arts = t.depth_artifacts(spark, root, processed_only=True)
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type", F.to_date("started_at").alias("scan_date"))
    return arts.join(scans, "scan_id")


_GROUP = ("person_id", "scan_type", "scan_date")


def _positions(spark: SparkSession, root: str, require_order: bool) -> DataFrame:
    f = _frame_groups(spark, root)
    if require_order:
        f = f.filter(F.col("order_number").isNotNull())
    return range_position(f.select(*_GROUP, "artifact_id", "captured_at", "order_number"),
                          ["captured_at", "order_number", "artifact_id"], _GROUP, name="pos", total="N")


def sliding_samples(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Every run of ``n`` consecutive depth frames per (person, scan type, scan date).

    Frames get exact positions within their group from range buckets; each frame
    is copied to the (at most ``n``) samples it belongs to, and every sample
    gathers its ``n`` frames, so no task holds more than one bucket of a group.
    """
    p = _positions(spark, root, require_order=True).filter(F.col("N") >= n)
    starts = F.filter(F.sequence(F.col("pos") - (n - 1), F.col("pos")),
                      lambda s: (s >= 0) & (s <= F.col("N") - n))
    members = p.select(*_GROUP, "artifact_id", "pos", F.explode(starts).alias("start"))
    return (members.groupBy(*_GROUP, "start")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "artifact_id"))).alias("__s"))
            .select(*_GROUP, F.col("start").cast("int").alias("start"),
                    F.transform("__s", lambda x: x["artifact_id"]).alias("artifact_ids")))


def systematic_samples(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """``n`` evenly spaced frames per group: positions skip//2 + i*skip with skip = N // n."""
    f = _positions(spark, root, require_order=False)
    skip = F.floor(F.col("N") / n)
    rel = F.col("pos") - F.floor(skip / 2)
    chosen = f.filter((F.col("N") >= n) & (rel >= 0) & (rel % skip == 0) & (rel / skip < n))
    return (chosen.groupBy(*_GROUP)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "artifact_id"))).alias("__s"))
            .select(*_GROUP, F.transform("__s", lambda s: s["artifact_id"]).alias("artifact_ids")))


def sample_per_scan(spark: SparkSession, root: str, k: int = 1, seed: int = 0) -> DataFrame:
    """At most ``k`` depth artifacts per scan in a seeded random order."""
    a = t.depth_artifacts(spark, root, processed_only=True).select("artifact_id", "scan_id")
    w = Window.partitionBy("scan_id").orderBy(seeded_hash(seed, "artifact_id"), "artifact_id")
    return a.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k).select("artifact_id", "scan_id")


def split_by_person(spark: SparkSession, root: str, seed: int = 0, fraction: float = 0.8) -> DataFrame:
    """Labelled depth artifacts split by child: the first floor(fraction * N) children are 'train'."""
    a = t.depth_artifacts(spark, root, processed_only=True).select("artifact_id", "person_id")
    persons = a.select("person_id").distinct().withColumn("__h", seeded_hash(seed, "person_id"))
    pos = global_position(persons, ["__h", "person_id"], total="__N")
    split = pos.select("person_id", F.when(F.col("position") < F.floor(F.col("__N") * fraction), F.lit("train"))
                       .otherwise(F.lit("validation")).alias("split"))
    return a.join(split, "person_id").select("artifact_id", "person_id", "split")


def split_scans_three_way(spark: SparkSession, root: str, seed: int = 0, test: float = 0.1,
                          validation: float = 0.1) -> DataFrame:
    """Whole scans: the first floor(0.1 N) are test, the next floor(0.1 M) of the remaining M validation."""
    s = t.read_table(spark, root, "scans").select("scan_id").distinct().withColumn("__h", seeded_hash(seed, "scan_id"))
    pos = global_position(s, ["__h", "scan_id"], total="__N")
    n_test = F.floor(F.col("__N") * test)
    n_val = F.floor((F.col("__N") - n_test) * validation)
    return pos.select("scan_id", F.when(F.col("position") < n_test, F.lit("test"))
                      .when(F.col("position") < n_test + n_val, F.lit("validation"))
                      .otherwise(F.lit("train")).alias("split"))


def top_up_cohort(spark: SparkSession, root: str, category: str = "Test", size: int = 100,
                  seed: int = 0) -> DataFrame:
    """Keep a cohort's members and add seeded random unassigned children up to ``size``.

    ``recorded`` marks added children with exactly one manual measurement; those
    are the ones whose category is written back (:func:`write_cohort`).
    """
    persons = t.read_table(spark, root, "persons")
    members = persons.filter(F.col("data_category") == category).select("person_id")
    n_members = members.select(F.count(F.lit(1))).scalar()
    free = (persons.filter(F.col("data_category").isNull()).select("person_id")
            .withColumn("__h", seeded_hash(seed, "person_id")))
    added = (global_position(free, ["__h", "person_id"])
             .filter(F.col("position") < F.lit(size) - n_members).select("person_id"))
    one = (t.manual_measurements(spark, root).groupBy("person_id").count()
           .filter(F.col("count") == 1).select("person_id"))
    added = added.join(one.withColumn("recorded", F.lit(True)), "person_id", "left")
    return (members.select("person_id", F.lit(True).alias("is_member"), F.lit(False).alias("recorded"))
            .unionByName(added.select("person_id", F.lit(False).alias("is_member"),
                                      F.coalesce("recorded", F.lit(False)).alias("recorded"))))


def write_cohort(cohort: DataFrame, category: str, path: str) -> None:
    """Append the category of the recorded children to the assignment table at ``path``."""
    (cohort.filter("recorded").select("person_id", F.lit(category).alias("data_category"))
     .write.mode("append").parquet(path))


def balanced_posture_sample(spark: SparkSession, root: str, start: int = 0, end: int = 8000,
                            seed: int = 0) -> DataFrame:
    """The same seeded slice [start, end) of standing and of lying colour artifacts."""
    scans = t.read_table(spark, root, "scans").select("scan_id", "scan_type")
    d = F.floor(F.col("scan_type") / 100)
    label = F.when(d == 1, F.lit("standing")).when(d == 2, F.lit("lying"))
    c = (t.colour_artifacts(spark, root).select("artifact_id", "scan_id").join(scans, "scan_id")
         .select("artifact_id", label.alias("label")).filter(F.col("label").isNotNull())
         .withColumn("__h", seeded_hash(seed, "artifact_id")))
    pos = global_position(c, ["__h", "artifact_id"], partition=["label"])
    return pos.filter((F.col("position") >= start) & (F.col("position") < end)).select("artifact_id", "label")


def draw_training_samples(spark: SparkSession, root: str, size: int = 1000, sequence_length: int = 1,
                          seed: int = 0, max_hours: float = 24.0) -> DataFrame:
    """Draws with replacement: a child, one of its measures, then frames within ``max_hours`` of it.

    Each level is drawn uniformly by a seeded hash modulo the number of
    candidates, looked up by dense index with equi-joins.  The eligible pairs of measure
    and frame are written to the folder in ``spark.checkpoint.dir`` once and read from there.
    """
    depth = t.depth_artifacts(spark, root).select("artifact_id", "person_id", "captured_at")
    m = (t.manual_measurements(spark, root).filter(F.col("height").isNotNull())
         .select("measurement_id", "person_id", "measured_at"))
    pairs = cat.within_interval(depth, m, "person_id", "captured_at", "measured_at", max_hours * 3600) \
        .select("measurement_id", "person_id", "artifact_id")
    target = f"{checkpoint_root(spark)}/eligible-{uuid.uuid4().hex}"
    pairs.write.parquet(target)
    pairs = spark.read.parquet(target)
    # Dense indexes of a measurement's frames and of a child's measurements, numbered per
    # hash bucket so a child with very many rows is spread over many tasks.
    arts = global_position(pairs.withColumn("__h", seeded_hash(seed, "artifact_id")), ["__h", "artifact_id"],
                           partition=["measurement_id"], bits=6, name="a_idx", total="n_arts")
    meas = pairs.select("person_id", "measurement_id").distinct().withColumn("__h", seeded_hash(seed, "measurement_id"))
    meas = global_position(meas, ["__h", "measurement_id"], partition=["person_id"], bits=6, name="m_idx",
                           total="n_meas")
    persons = meas.select("person_id").distinct().withColumn("__h", seeded_hash(seed, "person_id"))
    persons = global_position(persons, ["__h", "person_id"], name="p_idx", total="n_persons").drop("__h")
    n_persons = persons.select(F.max("n_persons")).scalar()
    draws = (spark.range(size).withColumnRenamed("id", "draw_index")
             .withColumn("p_idx", F.pmod(seeded_hash(seed, "draw_index", F.lit("person")), n_persons)))
    draws = draws.join(persons.select("p_idx", "person_id"), "p_idx")
    draws = draws.join(meas.select("person_id", "n_meas").distinct(), "person_id")
    draws = draws.withColumn("m_idx", F.pmod(seeded_hash(seed, "draw_index", F.lit("measure")), F.col("n_meas")))
    draws = draws.join(meas.select("person_id", "m_idx", "measurement_id"), ["person_id", "m_idx"])
    slots = draws.select("draw_index", "person_id", "measurement_id",
                         F.explode(F.sequence(F.lit(0), F.lit(sequence_length - 1))).alias("slot"))
    counts = arts.select("measurement_id", "n_arts").distinct()
    slots = (slots.join(counts, "measurement_id")
             .withColumn("a_idx", F.pmod(seeded_hash(seed, "draw_index", "slot", F.lit("frame")), F.col("n_arts"))))
    picked = slots.join(arts.select("measurement_id", "a_idx", "artifact_id"), ["measurement_id", "a_idx"])
    return (picked.groupBy("draw_index", "person_id", "measurement_id")
            .agg(F.array_sort(F.collect_list(F.struct("slot", "artifact_id"))).alias("__s"))
            .select("draw_index", "person_id", "measurement_id",
                    F.transform("__s", lambda s: s["artifact_id"]).alias("artifact_ids")))


def subset_tasks(spark: SparkSession, root: str, fractions: Sequence[float] = (0.1, 0.25, 0.5, 1.0),
                 seed: int = 0, train_share: float = 0.8) -> DataFrame:
    """Per fraction, an independent seeded subset of floor(N f) children split 80/20."""
    p = t.read_table(spark, root, "persons").select("person_id").distinct()
    p = (p.withColumn("fraction", F.explode(F.array(*[F.lit(float(f)) for f in fractions])))
         .withColumn("__h", seeded_hash(seed, "fraction", "person_id")))
    pos = global_position(p, ["__h", "person_id"], partition=["fraction"], total="__N")
    count = F.floor(F.col("__N") * F.col("fraction"))
    return (pos.filter(F.col("position") < count)
            .select("fraction", "person_id", F.when(F.col("position") < F.floor(count * train_share), F.lit("train"))
                    .otherwise(F.lit("test")).alias("split")))


def shuffle_into_batches(spark: SparkSession, root: str, repeats: int = 2, batch_size: int = 256,
                         seed: int = 0) -> DataFrame:
    """Repeat the depth examples, shuffle them globally by a seeded order and number the batches."""
    a = t.depth_artifacts(spark, root, processed_only=True).select("artifact_id")
    a = (a.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
         .withColumn("__h", seeded_hash(seed, "artifact_id", "copy")))
    pos = global_position(a, ["__h", "artifact_id", "copy"])
    return pos.select("artifact_id", "copy", "position",
                      F.floor(F.col("position") / batch_size).cast("long").alias("batch"))


def assign_new_persons(spark: SparkSession, root: str, assignments_path: str | None = None,
                       seed: int = 0, test_share: float = 0.25) -> DataFrame:
    """Train/Test for every child: existing categories and earlier assignments stay, new ones are drawn."""
    persons = t.read_table(spark, root, "persons").select("person_id", "data_category")
    if assignments_path is not None:
        try:
            prior = spark.read.parquet(assignments_path).select("person_id", F.col("data_category").alias("__prior"))
        except Exception as exc:  # the first run has no table yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            prior = None
    else:
        prior = None
    if prior is not None:
        persons = persons.join(prior, "person_id", "left")
    else:
        persons = persons.withColumn("__prior", F.lit(None).cast("string"))
    drawn = F.when(unit_uniform(seed, "person_id") < test_share, F.lit("Test")).otherwise(F.lit("Train"))
    is_new = F.col("data_category").isNull() & F.col("__prior").isNull()
    return persons.select("person_id", F.coalesce("data_category", "__prior", drawn).alias("data_category"),
                          is_new.alias("is_new"))


def append_assignments(assigned: DataFrame, assignments_path: str) -> None:
    """Append only the newly drawn assignments; a re-run finds none and adds nothing."""
    assigned.filter("is_new").select("person_id", "data_category").write.mode("append").parquet(assignments_path)
