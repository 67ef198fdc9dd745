"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes the same table as the job of the same name, over the
catalog tables registered as views under their names.  The test-suite runs
them next to the Spark jobs and compares the results row by row.
"""

# Shared pieces: de-duplicated artifacts and manual measurements, the same-day
# truth (earliest manual measurement of the scan's child on the scan's date) and
# valid predictions of the height models with their truth.
_BASE = """
art AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts ORDER BY artifact_id),
manual AS (SELECT DISTINCT ON (measurement_id) * FROM measurements WHERE type = 'manual' ORDER BY measurement_id),
scan AS (SELECT scan_id, person_id, scan_type, CAST(started_at AS DATE) AS d FROM scans)
"""


def _truth(target: str) -> str:
    return f"""
truth AS (
  SELECT person_id, d, measurement_id, {target} AS truth, age_days FROM (
    SELECT person_id, CAST(measured_at AS DATE) AS d, measurement_id, {target}, age_days,
           row_number() OVER (PARTITION BY person_id, CAST(measured_at AS DATE)
                              ORDER BY measured_at, measurement_id) AS rn
    FROM manual WHERE {target} IS NOT NULL) q WHERE rn = 1)
"""


def _pred(prefix: str, target: str) -> str:
    return f"""WITH {_BASE}, {_truth(target)},
pred AS (
  SELECT r.result_id, r.artifact_id, r.model_id, r.float_value AS prediction, s.person_id, s.scan_id,
         s.scan_type, t.truth, t.age_days, abs(t.truth - r.float_value) AS abs_error
  FROM artifact_results r JOIN art a USING (artifact_id) JOIN scan s ON s.scan_id = a.scan_id
  JOIN truth t ON t.person_id = s.person_id AND t.d = s.d
  WHERE r.model_id LIKE '{prefix}%' AND r.float_value IS NOT NULL AND NOT isnan(r.float_value)),
grp AS (
  SELECT model_id, person_id, scan_type, round(avg(truth) - avg(prediction), 9) AS error,
         avg(age_days) AS age_days
  FROM pred GROUP BY model_id, person_id, scan_type)
"""


def _tolerances(values) -> str:
    return "(VALUES " + ", ".join(f"({v}::DOUBLE)" for v in values) + ") tol(tolerance)"


_HEIGHT_TOL = (0.2, 0.4, 0.6, 1.0, 1.2, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0)
_WEIGHT_TOL = (0.08, 0.12, 0.21, 0.42, 0.84, 1.0, 1.2, 1.5)

HEIGHT_ACCURACY_AT_TOLERANCES = _pred("height", "height") + f"""
SELECT model_id, scan_type, tolerance, count(*) AS n_groups,
       100.0 * count(*) FILTER (WHERE abs(error) <= tolerance) / count(*) AS pct_within,
       avg(abs(error)) AS mae
FROM grp CROSS JOIN {_tolerances(_HEIGHT_TOL)}
GROUP BY model_id, scan_type, tolerance
"""

WEIGHT_ACCURACY_AT_TOLERANCES = _pred("weight", "weight") + f"""
SELECT model_id, scan_type, tolerance, count(*) AS n_groups,
       100.0 * count(*) FILTER (WHERE abs(error) <= tolerance) / count(*) AS pct_within,
       avg(abs(error)) AS mae
FROM grp CROSS JOIN {_tolerances(_WEIGHT_TOL)}
GROUP BY model_id, scan_type, tolerance
"""

HEIGHT_ACCURACY_BY_SEX = _pred("height", "height") + """,
sexed AS (
  SELECT g.*, CASE WHEN lower(trim(p.sex)) IN ('f', 'female') THEN 'female'
                   WHEN lower(trim(p.sex)) IN ('m', 'male') THEN 'male' ELSE 'unknown' END AS sex
  FROM grp g LEFT JOIN persons p USING (person_id)),
cells AS (SELECT DISTINCT model_id, scan_type, s.sex FROM grp,
          (VALUES ('female'), ('male'), ('unknown')) s(sex))
SELECT c.model_id, c.scan_type, c.sex, count(x.error) AS n_groups,
       coalesce(100.0 * count(*) FILTER (WHERE abs(x.error) <= 1) / nullif(count(x.error), 0), 0) AS pct_within
FROM cells c LEFT JOIN sexed x USING (model_id, scan_type, sex)
GROUP BY c.model_id, c.scan_type, c.sex
"""

HEIGHT_ACCURACY_BY_AGE = _pred("height", "height") + """,
aged AS (SELECT *, CAST(floor(age_days / 365) AS INTEGER) AS age_years FROM grp
         WHERE age_days >= 0 AND age_days < 5 * 365),
cells AS (SELECT DISTINCT model_id, scan_type, k.age_years FROM grp, range(5) k(age_years))
SELECT c.model_id, c.scan_type, CAST(c.age_years AS INTEGER) AS age_years, count(x.error) AS n_groups,
       coalesce(100.0 * count(*) FILTER (WHERE abs(x.error) <= 1) / nullif(count(x.error), 0), 0) AS pct_within
FROM cells c LEFT JOIN aged x USING (model_id, scan_type, age_years)
GROUP BY c.model_id, c.scan_type, c.age_years
"""

HEIGHT_MAE_BY_SCAN_TYPE = _pred("height", "height") + """
SELECT model_id, scan_type, 'artifact' AS level, count(*) AS n, avg(abs_error) AS mae FROM pred
GROUP BY model_id, scan_type
UNION ALL
SELECT model_id, scan_type, 'scan' AS level, count(*) AS n, avg(e) AS mae FROM (
  SELECT model_id, person_id, scan_type, abs(avg(truth) - avg(prediction)) AS e FROM pred
  GROUP BY model_id, person_id, scan_type) q
GROUP BY model_id, scan_type
"""

HEIGHT_ERROR_HISTOGRAM = _pred("height", "height") + """,
binned AS (SELECT model_id, CASE WHEN abs_error > 20 THEN -1 WHEN abs_error = 20 THEN 48
                                 ELSE CAST(floor(abs_error * 49 / 20) AS INTEGER) END AS bin FROM pred),
cells AS (SELECT DISTINCT model_id, b.bin FROM pred, range(-1, 49) b(bin))
SELECT c.model_id, CAST(c.bin AS INTEGER) AS bin,
       CASE WHEN c.bin >= 0 THEN 20.0 * c.bin / 49 END AS lo,
       CASE WHEN c.bin >= 0 THEN 20.0 * (c.bin + 1) / 49 END AS hi,
       count(x.bin) AS count
FROM cells c LEFT JOIN binned x USING (model_id, bin)
GROUP BY c.model_id, c.bin
"""

HEIGHT_WORST_AND_BEST_ERRORS = _pred("height", "height") + """
SELECT * FROM (
  SELECT model_id, 'worst' AS side,
         CAST(row_number() OVER (PARTITION BY model_id ORDER BY abs_error DESC, artifact_id) AS INTEGER) AS position,
         artifact_id, person_id, scan_type, truth, prediction, abs_error FROM pred) q WHERE position <= 20
UNION ALL
SELECT * FROM (
  SELECT model_id, 'best' AS side,
         CAST(row_number() OVER (PARTITION BY model_id ORDER BY abs_error, artifact_id) AS INTEGER) AS position,
         artifact_id, person_id, scan_type, truth, prediction, abs_error FROM pred) q WHERE position <= 20
"""

HEIGHT_ERROR_BANDS = _pred("height", "height") + """
SELECT b.band, g.person_id, g.scan_type, g.error, g.age_days
FROM grp g JOIN (VALUES ('above_50', 50.0, NULL), ('above_20', 20.0, NULL), ('8_to_10', 8.0, 10.0),
                        ('6_to_8', 6.0, 8.0)) b(band, lo, hi)
  ON (b.hi IS NULL AND abs(g.error) > b.lo) OR (b.hi IS NOT NULL AND abs(g.error) BETWEEN b.lo AND b.hi)
WHERE g.model_id = 'height_depth_a'
"""

INACCURATE_GROUP_OVERLAP = _pred("height", "height") + """,
a AS (SELECT person_id, scan_type FROM grp WHERE model_id = 'height_depth_a' AND abs(error) >= 2),
b AS (SELECT person_id, scan_type FROM grp WHERE model_id = 'height_depth_b' AND abs(error) >= 2),
u AS (SELECT * FROM a UNION SELECT * FROM b),
i AS (SELECT * FROM a INTERSECT SELECT * FROM b)
SELECT (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b, (SELECT count(*) FROM u) AS n_union,
       (SELECT count(*) FROM i) AS n_intersection,
       100.0 * (SELECT count(*) FROM i) / nullif((SELECT count(*) FROM u), 0) AS pct_overlap
"""

SAME_DAY_MEASURES = f"""WITH {_BASE}
SELECT a.artifact_id, m.measurement_id, a.scan_id, s.person_id, m.height, m.weight, m.muac, a.file_path
FROM art a JOIN scan s USING (scan_id)
JOIN manual m ON m.person_id = s.person_id AND CAST(m.measured_at AS DATE) = s.d
WHERE a.format IN ('depth', 'application/zip')
"""

MEASURES_WITHIN_DAY = f"""WITH {_BASE}
SELECT a.artifact_id, m.measurement_id, a.person_id,
       epoch_us(a.captured_at - m.measured_at) / 1e6 AS gap_seconds, m.height, m.weight
FROM art a JOIN manual m ON m.person_id = a.person_id
WHERE abs(epoch_us(a.captured_at) - epoch_us(m.measured_at)) <= 86400000000::BIGINT
"""

def _lms(y: str, l: str, m: str, s: str) -> str:
    """The LMS z-score with linear extension beyond +-3 SD, rounded half-even to 2 places."""
    raw = f"((pow({y} / {m}, {l}) - 1) / ({l} * {s}))"
    sd = lambda k: f"({m} * pow(1 + {l} * {s} * ({k}), 1 / {l}))"
    return (f"round_even(CASE WHEN {raw} > 3 THEN 3 + ({y} - {sd(3)}) / ({sd(3)} - {sd(2)}) "
            f"WHEN {raw} < -3 THEN -3 + ({y} - {sd(-3)}) / ({sd(-2)} - {sd(-3)}) ELSE {raw} END, 2)")


GROWTH_ZSCORES = f"""
WITH m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements WHERE type = 'manual' ORDER BY measurement_id),
x AS (
  SELECT m.measurement_id, m.person_id, m.age_days, m.height, m.weight,
         CASE WHEN lower(trim(p.sex)) IN ('f', 'female') THEN 'F'
              WHEN lower(trim(p.sex)) IN ('m', 'male') THEN 'M' END AS sex
  FROM m LEFT JOIN persons p USING (person_id)),
y AS (
  SELECT *,
    CASE WHEN height BETWEEN 45 AND 120 THEN
      CASE WHEN age_days <= 731 AND height > 110 THEN 'wfh'
           WHEN age_days <= 731 THEN 'wfl'
           WHEN age_days > 731 AND height < 65 THEN 'wfl'
           WHEN age_days > 731 THEN 'wfh' END END AS want,
    CAST(round(round_even(height, 1) * 10) AS INTEGER) AS hkey
  FROM x),
z AS (
  SELECT y.*, wa.l AS al, wa.m AS am, wa.s AS as_, lh.l AS hl, lh.m AS hm, lh.s AS hs,
         ws.l AS sl, ws.m AS sm, ws.s AS ss
  FROM y
  LEFT JOIN growth_standards wa ON wa.chart = 'wfa' AND wa.sex = y.sex AND wa.key = y.age_days
  LEFT JOIN growth_standards lh ON lh.chart = 'lhfa' AND lh.sex = y.sex AND lh.key = y.age_days
  LEFT JOIN growth_standards ws ON ws.chart = y.want AND ws.sex = y.sex AND ws.key = y.hkey)
SELECT measurement_id, person_id, age_days, sex,
       {_lms("weight", "al", "am", "as_")} AS z_wfa, {_lms("height", "hl", "hm", "hs")} AS z_lhfa,
       {_lms("weight", "sl", "sm", "ss")} AS z_wfs,
       CASE WHEN {_lms("weight", "sl", "sm", "ss")} IS NOT NULL THEN want END AS wfs_chart
FROM z
"""

FIND_OUTLIER_PERSONS = """
WITH m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements WHERE type = 'manual' ORDER BY measurement_id)
SELECT DISTINCT rule, person_id FROM (
  SELECT 'age_too_young' AS rule, person_id FROM m WHERE age_days < 182.5
  UNION ALL SELECT 'age_too_old', person_id FROM m WHERE age_days > 2190
  UNION ALL SELECT 'weight_too_low', person_id FROM m WHERE weight < 5
  UNION ALL SELECT 'weight_too_high', person_id FROM m WHERE weight > 30
  UNION ALL SELECT 'height_too_low', person_id FROM m WHERE height < 40
  UNION ALL SELECT 'height_too_high', person_id FROM m WHERE height > 150) q
"""

INCONSISTENT_PERSONS = """
WITH m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements
           WHERE type = 'manual' AND height IS NOT NULL ORDER BY measurement_id),
o AS (SELECT *, CAST(measured_at AS DATE) AS d,
             first_value(height) OVER (PARTITION BY person_id, CAST(measured_at AS DATE)
                                       ORDER BY measured_at, measurement_id) AS day_first,
             first_value(height) OVER (PARTITION BY person_id ORDER BY measured_at, measurement_id) AS person_first
      FROM m),
per AS (SELECT person_id, count(DISTINCT d) AS n_days, max(abs(height - day_first)) AS max_same_day_diff,
               max(abs(day_first - person_first)) AS max_day_drift FROM o GROUP BY person_id)
SELECT * FROM per WHERE max_same_day_diff > 2 OR max_day_drift > 5
"""

GATE_HEIGHT_RESULTS = """
WITH art AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id FROM artifacts ORDER BY artifact_id)
SELECT r.result_id, r.artifact_id, r.model_id, s.scan_type, r.float_value,
       reason IS NULL AS accepted, reason AS reject_reason
FROM (SELECT *, CASE WHEN float_value IS NULL OR isnan(float_value) THEN 'not_a_number'
                     WHEN float_value < 45 THEN 'too_small' WHEN float_value > 130 THEN 'too_large' END AS r0
      FROM artifact_results WHERE model_id LIKE 'height%') r
LEFT JOIN art a USING (artifact_id) LEFT JOIN scans s ON s.scan_id = a.scan_id,
LATERAL (SELECT coalesce(r.r0, CASE WHEN s.scan_type BETWEEN 200 AND 299 AND r.float_value > 100
                                    THEN 'lying_too_large' END) AS reason) z
"""

POSTURE_CLASS_WEIGHTS = """
WITH c AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id FROM artifacts
           WHERE format IN ('rgb', 'image/jpeg') ORDER BY artifact_id),
l AS (SELECT CASE CAST(floor(s.scan_type / 100) AS INTEGER) WHEN 1 THEN 'standing' WHEN 2 THEN 'lying' END AS label
      FROM c JOIN scans s USING (scan_id)),
g AS (SELECT label, count(*) AS n FROM l WHERE label IS NOT NULL GROUP BY label)
SELECT label, n, (SELECT sum(n) FROM g) / ((SELECT count(*) FROM g) * n) AS weight FROM g
"""

TRAINING_HISTORY_SUMMARY = """
SELECT run_id, metric, first(model_id) AS model_id, count(*) AS n_epochs, avg(value) AS mean_value
FROM training_history WHERE epoch >= 0 AND epoch < 10 GROUP BY run_id, metric
"""

SCAN_TYPE_AGE_TABLE = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id FROM artifacts ORDER BY artifact_id),
x AS (SELECT s.scan_type, CAST(floor((CAST(s.started_at AS DATE) - p.birth_date) / 365) AS INTEGER) AS y
      FROM a JOIN scans s USING (scan_id) JOIN persons p ON p.person_id = s.person_id
      WHERE p.birth_date IS NOT NULL)
SELECT scan_type, count(*) FILTER (WHERE y = 0) AS y0, count(*) FILTER (WHERE y = 1) AS y1,
       count(*) FILTER (WHERE y = 2) AS y2, count(*) FILTER (WHERE y = 3) AS y3, count(*) FILTER (WHERE y = 4) AS y4
FROM x WHERE y BETWEEN 0 AND 4 GROUP BY scan_type
"""

RECONCILE_CAPTURE_FILES = """
WITH c AS (SELECT DISTINCT file_path FROM artifacts WHERE format IN ('depth', 'application/zip')),
s AS (SELECT DISTINCT file_path FROM captures)
SELECT (SELECT count(*) FROM c) AS n_catalog, (SELECT count(*) FROM s) AS n_storage,
       (SELECT count(*) FROM c JOIN s USING (file_path)) AS n_both,
       (SELECT count(*) FROM c ANTI JOIN s USING (file_path)) AS n_catalog_only,
       (SELECT count(*) FROM s ANTI JOIN c USING (file_path)) AS n_storage_only
"""

LIMIT_CHILDREN = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, person_id, scan_id FROM artifacts ORDER BY artifact_id),
p AS (SELECT DISTINCT person_id FROM a ORDER BY person_id LIMIT 10)
SELECT a.* FROM a SEMI JOIN p USING (person_id)
"""

NEAREST_COLOUR_FRAME = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts ORDER BY artifact_id),
d AS (SELECT artifact_id, scan_id, device_seconds FROM a WHERE format IN ('depth', 'application/zip', 'pcd')),
c AS (SELECT artifact_id, scan_id, device_seconds FROM a WHERE format IN ('rgb', 'image/jpeg')),
ranked AS (
  SELECT d.artifact_id AS depth_artifact_id, c.artifact_id AS rgb_artifact_id, d.scan_id,
         c.device_seconds - d.device_seconds AS gap_seconds,
         row_number() OVER (PARTITION BY d.artifact_id
                            ORDER BY abs(c.device_seconds - d.device_seconds), c.device_seconds DESC,
                                     c.artifact_id DESC) AS rn
  FROM d JOIN c USING (scan_id))
SELECT depth_artifact_id, rgb_artifact_id, scan_id, gap_seconds FROM ranked WHERE rn = 1
"""

SCAN_TYPE_FIELDS = """
SELECT scan_id, scan_type, posture, view, CASE WHEN posture IS NOT NULL THEN posture || '_' || view END AS name,
       coalesce(scan_type IN (104, 107, 110), false) AS legacy
FROM scans LEFT JOIN (VALUES (100, 'standing', 'front'), (101, 'standing', '360'), (102, 'standing', 'back'),
                             (200, 'lying', 'front'), (201, 'lying', 'side'), (202, 'lying', 'back'),
                             (104, 'standing', 'front'), (107, 'standing', '360'), (110, 'standing', 'back'))
  codes(code, posture, view) ON codes.code = scans.scan_type
"""

PARSE_ARTIFACT_PATHS = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, file_path FROM artifacts ORDER BY artifact_id),
n AS (SELECT artifact_id, split_part(file_path, '/', 1) AS root,
             string_split(regexp_replace(string_split(file_path, '/')[-1], '\\.[^.]*$', ''), '_') AS p FROM a)
SELECT artifact_id, root, p[1] AS kind, p[2] AS qr_code, TRY_CAST(p[3] AS BIGINT) AS epoch_ms,
       TRY_CAST(p[4] AS INTEGER) AS path_scan_type, TRY_CAST(p[5] AS INTEGER) AS frame_index FROM n
"""

PROFILE_MEASUREMENTS = """
WITH m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements WHERE type = 'manual' ORDER BY measurement_id),
long AS (SELECT person_id, 'height' AS column_name, height AS v FROM m UNION ALL
         SELECT person_id, 'weight', weight FROM m UNION ALL
         SELECT person_id, 'muac', muac FROM m UNION ALL
         SELECT person_id, 'age_days', CAST(age_days AS DOUBLE) FROM m)
SELECT column_name, count(*) AS n, avg(v) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS stddev,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max, count(DISTINCT person_id) AS n_persons
FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY column_name
UNION ALL
SELECT 'catalog', count(*), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(DISTINCT person_id) FROM m
"""

CLASSIFY_NUTRITION = f"""
WITH z AS ({GROWTH_ZSCORES}),
m AS (SELECT DISTINCT ON (measurement_id) measurement_id, muac FROM measurements WHERE type = 'manual'
      ORDER BY measurement_id)
SELECT z.measurement_id, z.person_id, z.z_wfa, z.z_lhfa, z.z_wfs, m.muac,
  CASE WHEN z_wfa < -3 THEN 'severe' WHEN z_wfa < -2 THEN 'moderate' WHEN z_wfa IS NOT NULL THEN 'healthy' END
    AS underweight,
  CASE WHEN z_lhfa < -3 THEN 'severe' WHEN z_lhfa < -2 THEN 'moderate' WHEN z_lhfa IS NOT NULL THEN 'healthy' END
    AS stunting,
  CASE WHEN z_wfs < -3 OR muac < 11.5 THEN 'SAM' WHEN z_wfs < -2 OR muac < 12.5 THEN 'MAM'
       WHEN z_wfs IS NOT NULL OR muac IS NOT NULL THEN 'healthy' END AS acute
FROM z JOIN m USING (measurement_id)
"""

COMBINED_MODEL_REPORT = f"""
SELECT 'height' AS target, model_id, scan_type, tolerance, n_groups, round_even(pct_within, 2) AS pct_within,
       round_even(mae, 2) AS mae FROM ({HEIGHT_ACCURACY_AT_TOLERANCES}) h
UNION ALL
SELECT 'weight', model_id, scan_type, tolerance, n_groups, round_even(pct_within, 2), round_even(mae, 2)
FROM ({WEIGHT_ACCURACY_AT_TOLERANCES}) w
"""

ENSEMBLE_UNCERTAINTY = f"""WITH {_BASE}, {_truth("height")},
e AS (SELECT artifact_id, avg(float_value) AS prediction, stddev_pop(float_value) AS uncertainty
      FROM artifact_results
      WHERE model_id IN ('height_depth_a', 'height_depth_b', 'height_depth_c')
        AND float_value IS NOT NULL AND NOT isnan(float_value)
      GROUP BY artifact_id HAVING count(DISTINCT model_id) = 3),
x AS (SELECT s.scan_type, e.uncertainty, abs(t.truth - e.prediction) AS abs_error
      FROM e JOIN art a USING (artifact_id) JOIN scan s ON s.scan_id = a.scan_id
      JOIN truth t ON t.person_id = s.person_id AND t.d = s.d)
SELECT scan_type, count(*) AS n_artifacts, CASE WHEN isnan(corr(abs_error, uncertainty)) THEN NULL
                                                ELSE corr(abs_error, uncertainty) END AS corr,
       avg(uncertainty) AS mean_uncertainty,
       100.0 * count(*) FILTER (WHERE uncertainty < 4 AND abs_error <= 1)
             / nullif(count(*) FILTER (WHERE uncertainty < 4), 0) AS pct_within_1cm,
       count(*) FILTER (WHERE uncertainty < 4) AS n_confident
FROM x GROUP BY scan_type
"""

ENRICHED_COHORT = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, person_id, format FROM artifacts ORDER BY artifact_id)
SELECT p.person_id, p.qr_code, a.artifact_id, a.format, r.result_id, r.float_value AS score
FROM persons p LEFT JOIN a USING (person_id)
LEFT JOIN artifact_results r ON r.artifact_id = a.artifact_id AND r.model_id = 'standing_laying_v2'
WHERE p.data_category = 'Test'
"""

CONSISTENT_ARTIFACTS = f"""
WITH bad AS ({INCONSISTENT_PERSONS}),
a AS (SELECT DISTINCT ON (artifact_id) artifact_id, person_id, scan_id, format FROM artifacts ORDER BY artifact_id)
SELECT a.* FROM a ANTI JOIN bad USING (person_id)
"""

CURATED_MEASUREMENTS = """
WITH m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements ORDER BY measurement_id)
SELECT measurement_id, person_id, type, lower(trim(type)) AS type_norm, measured_at, age_days, height, weight, muac,
       latitude, longitude, recorded_at
FROM m
WHERE height IS NOT NULL
  AND (type <> 'manual' OR (height BETWEEN 40 AND 150 AND weight IS NOT NULL AND weight BETWEEN 5 AND 30))
"""

POSTURE_AGREEMENT = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id FROM artifacts ORDER BY artifact_id),
x AS (SELECT r.result_id, r.artifact_id, s.scan_type, r.float_value AS score,
             CASE CAST(floor(s.scan_type / 100) AS INTEGER) WHEN 1 THEN r.float_value
                  WHEN 2 THEN 1 - r.float_value END AS agreement
      FROM artifact_results r JOIN a USING (artifact_id) JOIN scans s ON s.scan_id = a.scan_id
      WHERE r.model_id = 'standing_laying_v2' AND r.float_value IS NOT NULL AND NOT isnan(r.float_value))
SELECT *, coalesce(agreement > 0.9, false) AS pass_090, coalesce(agreement > 0.98, false) AS pass_098 FROM x
"""

SAMPLE_PATHS = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts ORDER BY artifact_id)
SELECT a.artifact_id,
       'scans/' || p.qr_code || '/' || s.scan_type || '/pc_' || a.scan_id || '_'
       || translate(strftime(a.captured_at, '%Y-%m-%d %H:%M:%S.%f'), ' :.', '---')
       || '_' || s.scan_type || '_' || printf('%03d', a.order_number) AS sample_path
FROM a JOIN scans s USING (scan_id) JOIN persons p ON p.person_id = a.person_id
WHERE a.format IN ('depth', 'application/zip') AND a.order_number IS NOT NULL
"""

SUPPORTED_SCAN_ARTIFACTS = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts ORDER BY artifact_id),
s AS (SELECT scan_id, scan_type, trim(scan_version) AS v FROM scans
      WHERE scan_version IS NOT NULL AND (NOT starts_with(trim(scan_version), 'v0.') OR starts_with(trim(scan_version), 'v0.9'))
        AND (scan_type BETWEEN 100 AND 109 OR scan_type BETWEEN 200 AND 209))
SELECT a.artifact_id, a.scan_id, s.scan_type, s.v AS scan_version, a.order_number
FROM a JOIN s USING (scan_id) WHERE a.format IN ('depth', 'application/zip')
"""

HEIGHT_ERROR_BY_REGION = """
WITH m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements ORDER BY measurement_id),
manual AS (SELECT person_id, height, longitude FROM m WHERE type = 'manual' AND longitude IS NOT NULL
           AND height IS NOT NULL AND longitude > 67 AND longitude < 90),
app AS (SELECT person_id, trim(type) AS app_type, height FROM m WHERE type <> 'manual' AND latitude IS NOT NULL
        AND height IS NOT NULL),
p AS (SELECT app.app_type, CASE WHEN manual.longitude < 75 THEN 'below_75' WHEN manual.longitude <= 79 THEN '75_to_79'
                                ELSE 'above_79' END AS band, abs(manual.height - app.height) AS e
      FROM manual JOIN app USING (person_id))
SELECT app_type, band, count(*) AS n_pairs, avg(e) AS mean_error, quantile_cont(e, 0.5) AS median_error
FROM p GROUP BY app_type, band
"""

VALUE_DISTRIBUTION = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id, person_id FROM artifacts ORDER BY artifact_id),
x AS (SELECT a.artifact_id, a.scan_id, a.person_id, s.scan_type, s.scan_version, d.model, p.sex,
             CAST(floor((CAST(s.started_at AS DATE) - p.birth_date) / 365) AS BIGINT) AS age_years
      FROM a LEFT JOIN scans s USING (scan_id) LEFT JOIN persons p ON p.person_id = a.person_id
      LEFT JOIN devices d ON d.device_id = s.device_id),
long AS (SELECT artifact_id, scan_id, person_id, 'age_years' AS attribute, CAST(age_years AS VARCHAR) AS value FROM x
         UNION ALL SELECT artifact_id, scan_id, person_id, 'sex', sex FROM x
         UNION ALL SELECT artifact_id, scan_id, person_id, 'device', model FROM x
         UNION ALL SELECT artifact_id, scan_id, person_id, 'version', scan_version FROM x
         UNION ALL SELECT artifact_id, scan_id, person_id, 'scan_type', CAST(scan_type AS VARCHAR) FROM x)
SELECT 'artifact' AS level, attribute, value, count(*) AS count FROM long GROUP BY attribute, value
UNION ALL SELECT 'scan', attribute, value, count(DISTINCT scan_id) FROM long GROUP BY attribute, value
UNION ALL SELECT 'person', attribute, value, count(DISTINCT person_id) FROM long GROUP BY attribute, value
"""

RGBD_TRAINING_PAIRS = f"""WITH {_BASE},
truth AS (
  SELECT * FROM (
    SELECT person_id, CAST(measured_at AS DATE) AS d, height, weight, muac, age_days,
           row_number() OVER (PARTITION BY person_id, CAST(measured_at AS DATE)
                              ORDER BY measured_at, measurement_id) AS rn
    FROM manual WHERE height IS NOT NULL AND weight IS NOT NULL) q
  WHERE rn = 1 AND age_days BETWEEN 182.5 AND 1825),
c AS (SELECT DISTINCT ON (scan_id, order_number) scan_id, order_number, artifact_id, file_path, captured_at
      FROM art WHERE format IN ('rgb', 'image/jpeg') AND order_number IS NOT NULL
      ORDER BY scan_id, order_number, artifact_id)
SELECT a.artifact_id AS depth_artifact_id, c.artifact_id AS rgb_artifact_id, a.scan_id, s.person_id, s.scan_type,
       a.order_number, a.file_path AS depth_path, c.file_path AS rgb_path, c.captured_at AS rgb_captured_at,
       'rgbd' AS format, t.height, t.weight, t.muac, t.age_days
FROM art a JOIN c USING (scan_id, order_number) JOIN scan s ON s.scan_id = a.scan_id
JOIN truth t ON t.person_id = s.person_id AND t.d = s.d
JOIN persons p ON p.person_id = s.person_id AND p.data_category = 'Train'
WHERE a.format IN ('depth', 'application/zip')
"""

SYSTEMATIC_FRAME_SAMPLES = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts WHERE format IN ('depth', 'application/zip')
           AND status = 204 ORDER BY artifact_id),
g AS (SELECT a.artifact_id, a.person_id, s.scan_type, CAST(s.started_at AS DATE) AS scan_date,
             row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY a.person_id, s.scan_type,
                                                                CAST(s.started_at AS DATE)) AS n
      FROM a JOIN scans s USING (scan_id)
      WINDOW w AS (PARTITION BY a.person_id, s.scan_type, CAST(s.started_at AS DATE)
                   ORDER BY a.captured_at, a.order_number, a.artifact_id)),
k AS (SELECT *, n // 5 AS skip FROM g WHERE n >= 5)
SELECT person_id, scan_type, scan_date, list(artifact_id ORDER BY pos) AS artifact_ids
FROM k WHERE pos >= skip // 2 AND (pos - skip // 2) % skip = 0 AND (pos - skip // 2) // skip < 5
GROUP BY person_id, scan_type, scan_date
"""

STUNTING_CONFUSION = _pred("height", "height") + f""",
sexed AS (SELECT pred.*, CASE WHEN lower(trim(p.sex)) IN ('f', 'female') THEN 'F'
                              WHEN lower(trim(p.sex)) IN ('m', 'male') THEN 'M' END AS sex
          FROM pred LEFT JOIN persons p USING (person_id)),
z AS (SELECT x.model_id,
             {_lms("x.truth", "a.l", "a.m", "a.s")} AS zt, {_lms("x.prediction", "b.l", "b.m", "b.s")} AS zp
      FROM sexed x
      JOIN growth_standards a ON a.chart = 'lhfa' AND a.sex = x.sex AND a.key = x.age_days
      JOIN growth_standards b ON b.chart = 'lhfa' AND b.sex = x.sex AND b.key = x.age_days
      WHERE x.age_days <= 1856 AND x.truth > 45 AND x.truth <= 120 AND x.prediction > 45 AND x.prediction <= 120),
c AS (SELECT model_id,
             CASE WHEN zt < -3 THEN 'severe' WHEN zt > -2 THEN 'healthy' ELSE 'moderate' END AS actual_class,
             CASE WHEN zp < -3 THEN 'severe' WHEN zp > -2 THEN 'healthy' ELSE 'moderate' END AS predicted_class
      FROM z WHERE zt IS NOT NULL AND zp IS NOT NULL),
r AS (SELECT * FROM (VALUES ('healthy', 0), ('moderate', 1), ('severe', 2)) r(cls, rk)),
cells AS (SELECT DISTINCT c.model_id, a.cls AS actual_class, b.cls AS predicted_class FROM c, r a, r b),
tot AS (SELECT model_id, count(*) AS n,
               count(*) FILTER (WHERE ra.rk = rp.rk) AS diag, count(*) FILTER (WHERE rp.rk < ra.rk) AS above,
               count(*) FILTER (WHERE rp.rk > ra.rk) AS below
        FROM c JOIN r ra ON ra.cls = c.actual_class JOIN r rp ON rp.cls = c.predicted_class GROUP BY model_id)
SELECT cells.model_id, cells.actual_class, cells.predicted_class, count(c.model_id) AS count,
       100.0 * any_value(tot.diag) / any_value(tot.n) AS pct_diagonal,
       100.0 * any_value(tot.above) / any_value(tot.n) AS pct_above,
       100.0 * any_value(tot.below) / any_value(tot.n) AS pct_below
FROM cells JOIN tot USING (model_id)
LEFT JOIN c ON c.model_id = cells.model_id AND c.actual_class = cells.actual_class
          AND c.predicted_class = cells.predicted_class
GROUP BY cells.model_id, cells.actual_class, cells.predicted_class
"""

_SKELETON_FILES = """
f AS (SELECT DISTINCT file_path, content FROM skeletons),
l AS (SELECT file_path, list_filter(string_split(content, chr(10)), lambda x: starts_with(x, 'v')) AS lines FROM f),
tk AS (SELECT file_path, len(lines) AS n, list_transform(lines, lambda x: string_split(trim(x), ' ')) AS toks FROM l),
ok AS (SELECT file_path, toks FROM tk
       WHERE n = 17 AND list_aggregate(list_transform(toks, lambda t: len(t) = 8 AND t[1] = 'v' AND t[5] = ''
             AND t[6] = '#' AND TRY_CAST(t[2] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[3] AS DOUBLE) IS NOT NULL
             AND TRY_CAST(t[4] AS DOUBLE) IS NOT NULL AND TRY_CAST(t[7] AS DOUBLE) IS NOT NULL
             AND TRY_CAST(t[8] AS DOUBLE) IS NOT NULL), 'bool_and')),
joints AS (
  SELECT CAST(regexp_extract(file_path, '([^/]+)\\.[^./]*$', 1) AS BIGINT) AS artifact_id,
         CAST(string_split(file_path, '/')[-2] AS BIGINT) AS scan_id,
         CAST(unnest(range(17)) AS INTEGER) AS joint, unnest(toks) AS t
  FROM ok),
jv AS (SELECT artifact_id, scan_id, joint, CAST(t[2] AS DOUBLE) AS x, CAST(t[3] AS DOUBLE) AS y,
              CAST(t[4] AS DOUBLE) AS z, CAST(t[7] AS DOUBLE) AS confidence, CAST(t[8] AS DOUBLE) AS distance_px
       FROM joints)
"""

SKELETON_JOINTS = f"""WITH {_SKELETON_FILES}
SELECT * FROM jv
"""


def _joint(i: int, axis: str) -> str:
    return f"max({axis}) FILTER (WHERE joint = {i})"


def _dist(a: int, b: int) -> str:
    return (f"sqrt(pow({_joint(b, 'x')} - {_joint(a, 'x')}, 2) + pow({_joint(b, 'y')} - {_joint(a, 'y')}, 2)"
            f" + pow({_joint(b, 'z')} - {_joint(a, 'z')}, 2))")


POSE_HEIGHTS = f"""WITH {_SKELETON_FILES},
c AS (SELECT artifact_id,
             greatest({_dist(1, 11)} + {_dist(11, 13)} + {_dist(13, 15)},
                      {_dist(2, 12)} + {_dist(12, 14)} + {_dist(14, 16)}) AS length,
             ({_joint(1, 'y')} + {_joint(2, 'y')}) / 2 AS eyes, {_joint(0, 'y')} AS nose
      FROM jv GROUP BY artifact_id),
s AS (SELECT artifact_id, length, CASE WHEN length <> 0 THEN eyes / length END AS standing_confidence, nose FROM c)
SELECT artifact_id, length, standing_confidence, standing_confidence > 0.5 AS standing,
       CASE WHEN standing_confidence > 0.5 THEN nose * 100 + 10.7 ELSE length * 100 + 11.35 END AS height
FROM s
"""

_JOINT_NAMES = ("nose", "left_eye", "right_eye", "left_ear", "right_ear", "left_shoulder", "right_shoulder",
                "left_elbow", "right_elbow", "left_wrist", "right_wrist", "left_hip", "right_hip", "left_knee",
                "right_knee", "left_ankle", "right_ankle")

JOINT_SCORES_WIDE = """
SELECT result_id, artifact_id, """ + ",\n       ".join(
    f"coalesce(CASE WHEN json_valid(json_value) THEN "
    f"TRY_CAST(json_extract(json_value, '$.pose_result[0].key_points_prob[{i}].{j}.score') AS DOUBLE) END, 0) "
    f"AS score_{j}" for i, j in enumerate(_JOINT_NAMES)) + """
FROM artifact_results WHERE model_id = 'pose_hr_v1'
"""

POSE_PERSON_BOXES = """
WITH d AS (SELECT result_id, json_value FROM artifact_results
           WHERE model_id = 'pose_hr_v1' AND json_valid(json_value)
             AND json_extract(json_value, '$.pose_result') IS NOT NULL),
p AS (SELECT result_id, CAST(i AS INTEGER) AS person_index,
             json_extract(json_value, '$.pose_result[' || i || ']') AS person
      FROM d, range(CAST(json_array_length(json_value, '$.pose_result') AS BIGINT)) r(i)),
b AS (SELECT result_id, person_index, CAST(person ->> '$.bbox_confidence_score' AS DOUBLE) AS bbox_confidence,
             CAST(person ->> '$.bbox_coordinates[0][0]' AS DOUBLE) AS x1, CAST(person ->> '$.bbox_coordinates[0][1]' AS DOUBLE) AS y1,
             CAST(person ->> '$.bbox_coordinates[1][0]' AS DOUBLE) AS x2, CAST(person ->> '$.bbox_coordinates[1][1]' AS DOUBLE) AS y2
      FROM p),
g AS (SELECT *, x2 - x1 AS w, y2 - y1 AS h FROM b WHERE bbox_confidence > 0.9)
SELECT result_id, person_index, x1 + w / 2 AS center_x, y1 + h / 2 AS center_y,
       1.25 * CASE WHEN w < 0.75 * h THEN h * 0.75 ELSE w END / 200 AS scale_x,
       1.25 * CASE WHEN w > 0.75 * h THEN w / 0.75 ELSE h END / 200 AS scale_y, bbox_confidence
FROM g
"""

SLIDING_FRAME_SAMPLES = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts WHERE format IN ('depth', 'application/zip')
           AND status = 204 AND order_number IS NOT NULL ORDER BY artifact_id),
g AS (SELECT a.artifact_id, a.person_id, s.scan_type, CAST(s.started_at AS DATE) AS scan_date,
             row_number() OVER w - 1 AS pos,
             list(a.artifact_id) OVER (w ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ids
      FROM a JOIN scans s USING (scan_id)
      WINDOW w AS (PARTITION BY a.person_id, s.scan_type, CAST(s.started_at AS DATE)
                   ORDER BY a.captured_at, a.order_number, a.artifact_id))
SELECT person_id, scan_type, scan_date, CAST(pos AS INTEGER) AS start, ids AS artifact_ids FROM g WHERE len(ids) = 5
"""

_POSE_DOCS = """
d AS (SELECT result_id, artifact_id, json_value,
             CAST(json_extract(json_value, '$.no_of_body_pose_detected') AS INTEGER) AS n_persons
      FROM artifact_results WHERE model_id = 'pose_hr_v1' AND json_valid(json_value)
        AND json_extract(json_value, '$.pose_result') IS NOT NULL),
people AS (SELECT result_id, artifact_id, n_persons, CAST(i AS INTEGER) AS person_index,
                  json_extract(json_value, '$.pose_result[' || i || ']') AS person
           FROM d, range(CAST(json_array_length(json_value, '$.pose_result') AS BIGINT)) r(i))
"""

POSE_KEYPOINT_ROWS = f"""WITH {_POSE_DOCS},
j AS (SELECT p.*, CAST(k AS INTEGER) AS joint,
             json_extract(person, '$.key_points_coordinate[' || k || ']') AS c,
             json_extract(person, '$.key_points_prob[' || k || ']') AS s
      FROM people p, range(CAST(json_array_length(person, '$.key_points_coordinate') AS BIGINT)) r(k))
SELECT result_id, artifact_id, person_index, joint, json_keys(c)[1] AS joint_name,
       CAST(json_extract(c, '$.' || json_keys(c)[1] || '.x') AS DOUBLE) AS x,
       CAST(json_extract(c, '$.' || json_keys(c)[1] || '.y') AS DOUBLE) AS y,
       CAST(json_extract(s, '$.' || json_keys(s)[1] || '.score') AS DOUBLE) AS score,
       CAST(json_extract(person, '$.body_pose_score') AS DOUBLE) AS body_pose_score,
       CAST(json_extract(person, '$.bbox_confidence_score') AS DOUBLE) AS bbox_confidence, n_persons
FROM j
"""

_PAIRS = ((15, 13), (13, 11), (16, 14), (14, 12), (11, 12), (5, 11), (6, 12), (5, 6), (5, 7), (6, 8), (7, 9),
          (8, 10), (1, 2), (0, 1), (0, 2), (1, 3), (2, 4), (3, 5), (4, 6))
_PAIR_VALUES = ", ".join(f"({i}, '{a}-{b}', {a}, {b})" for i, (a, b) in enumerate(_PAIRS))

POSE_SUMMARIES = f"""WITH kp AS ({POSE_KEYPOINT_ROWS}),
pairs AS (SELECT * FROM (VALUES {_PAIR_VALUES}) p(i, pair, a, b)),
per AS (SELECT result_id, person_index, any_value(artifact_id) AS artifact_id, any_value(n_persons) AS n_persons,
               avg(score) AS mean_score FROM kp GROUP BY result_id, person_index),
hits AS (SELECT k1.result_id, k1.person_index, pairs.i, pairs.pair, (k1.score > 0.1 AND k2.score > 0.1) AS found
         FROM pairs JOIN kp k1 ON k1.joint = pairs.a JOIN kp k2 ON k2.joint = pairs.b
           AND k2.result_id = k1.result_id AND k2.person_index = k1.person_index)
SELECT per.result_id, per.person_index, per.artifact_id, per.n_persons, per.mean_score,
       CAST(count(*) FILTER (WHERE found) AS INTEGER) AS n_pairs_found,
       coalesce(list(pair ORDER BY i) FILTER (WHERE NOT found), []) AS missing_pairs
FROM per JOIN hits USING (result_id, person_index)
GROUP BY per.result_id, per.person_index, per.artifact_id, per.n_persons, per.mean_score
"""

MISSING_KEYPOINT_REPORT = f"""WITH {_POSE_DOCS},
pairs AS (SELECT * FROM (VALUES {_PAIR_VALUES}) p(i, pair, a, b)),
img AS (SELECT result_id, json_extract(json_value, '$.pose_result[0]') AS p0 FROM d),
sc AS (SELECT img.result_id, pairs.pair,
              coalesce(TRY_CAST(json_extract(json_extract(p0, '$.key_points_prob[' || pairs.a || ']'),
                         '$.*.score')[1] AS DOUBLE) > 0.1
                       AND TRY_CAST(json_extract(json_extract(p0, '$.key_points_prob[' || pairs.b || ']'),
                         '$.*.score')[1] AS DOUBLE) > 0.1, false) AS found
       FROM img, pairs),
m AS (SELECT pair, count(*) FILTER (WHERE NOT found) AS misses FROM sc GROUP BY pair),
tot AS (SELECT (SELECT count(*) FROM img) AS images,
               (SELECT count(DISTINCT result_id) FROM sc WHERE NOT found) AS images_with_missing,
               (SELECT sum(misses) FROM m) AS total_misses,
               (SELECT max(misses) FROM m WHERE misses > 0) AS mx, (SELECT min(misses) FROM m WHERE misses > 0) AS mn,
               (SELECT avg(misses) FROM m WHERE misses > 0) AS mean_nonzero,
               (SELECT stddev_samp(misses) FROM m WHERE misses > 0) AS stddev_nonzero)
SELECT pair, misses, coalesce(misses = mx, false) AS is_most, coalesce(misses = mn, false) AS is_least,
       total_misses, images, images_with_missing, 100.0 * images_with_missing / images AS pct_images_with_missing,
       mean_nonzero, stddev_nonzero
FROM m, tot
"""

BONE_FEATURES = f"""WITH {_SKELETON_FILES},
w AS (SELECT artifact_id, list(x ORDER BY joint) AS xs, list(y ORDER BY joint) AS ys, list(z ORDER BY joint) AS zs
      FROM jv GROUP BY artifact_id)
SELECT artifact_id, [""" + ", ".join(
    f"xs[{b + 1}] - xs[{a + 1}], ys[{b + 1}] - ys[{a + 1}], zs[{b + 1}] - zs[{a + 1}], "
    f"sqrt(pow(xs[{b + 1}] - xs[{a + 1}], 2) + pow(ys[{b + 1}] - ys[{a + 1}], 2) + pow(zs[{b + 1}] - zs[{a + 1}], 2))"
    for a, b in ((14, 16), (13, 15), (12, 14), (11, 13), (6, 12), (5, 11), (5, 6), (0, 5), (0, 6), (0, 2), (0, 1))) + ", " + \
    " + ".join(f"sqrt(pow(xs[{b + 1}] - xs[{a + 1}], 2) + pow(ys[{b + 1}] - ys[{a + 1}], 2) + pow(zs[{b + 1}] - zs[{a + 1}], 2))"
               for a, b in ((5, 11), (11, 13), (13, 15))) + ", " + \
    " + ".join(f"sqrt(pow(xs[{b + 1}] - xs[{a + 1}], 2) + pow(ys[{b + 1}] - ys[{a + 1}], 2) + pow(zs[{b + 1}] - zs[{a + 1}], 2))"
               for a, b in ((6, 12), (12, 14), (14, 16))) + """] AS features
FROM w
"""

POSTURE_BY_SCAN = f"""WITH h AS ({POSE_HEIGHTS}),
s AS (SELECT DISTINCT CAST(regexp_extract(file_path, '([^/]+)\\.[^./]*$', 1) AS BIGINT) AS artifact_id,
             CAST(string_split(file_path, '/')[-2] AS BIGINT) AS scan_id FROM skeletons)
SELECT scan_id, count(*) AS n_frames, avg(standing_confidence) AS mean_standing_confidence,
       avg(standing_confidence) > 0.5 AS standing
FROM h JOIN s USING (artifact_id)
WHERE length <> 0
GROUP BY scan_id
"""

SCAN_POSE_HEIGHT_SUMMARY = f"""WITH {_BASE}, {_truth("height")},
h AS ({POSE_HEIGHTS}),
s AS (SELECT DISTINCT CAST(regexp_extract(file_path, '([^/]+)\\.[^./]*$', 1) AS BIGINT) AS artifact_id,
             CAST(string_split(file_path, '/')[-2] AS BIGINT) AS scan_id FROM skeletons),
v AS (SELECT s.scan_id, h.height FROM h JOIN s USING (artifact_id)
      WHERE h.height IS NOT NULL AND NOT isnan(h.height) AND NOT isinf(h.height) AND h.height BETWEEN 45 AND 130),
g AS (SELECT scan_id, count(*) AS n_frames, median(height) AS median_height, max(height) - min(height) AS spread
      FROM v GROUP BY scan_id)
SELECT g.scan_id, g.n_frames, g.median_height, g.spread, t.truth, abs(t.truth - g.median_height) AS error
FROM g LEFT JOIN scan USING (scan_id) LEFT JOIN truth t ON t.person_id = scan.person_id AND t.d = scan.d
"""

_SCAN_TOL = (0.2, 0.4, 0.6, 1.0, 1.2, 1.4, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0)

SCAN_ACCURACY_BY_VIEW = f"""WITH x AS ({SCAN_POSE_HEIGHT_SUMMARY}),
v AS (SELECT x.error, s.scan_type % 100 AS view FROM x JOIN scans s USING (scan_id) WHERE x.error IS NOT NULL),
both_ AS (SELECT view, error FROM v UNION ALL SELECT NULL, error FROM v)
SELECT view, tolerance, count(*) AS n_scans,
       100.0 * count(*) FILTER (WHERE error <= tolerance) / count(*) AS pct_within, avg(error) AS mean_error
FROM both_ CROSS JOIN {_tolerances(_SCAN_TOL)}
GROUP BY view, tolerance
"""

MEDICAL_KPIS = f"""WITH {_BASE},
truth AS (SELECT * FROM (SELECT m.*, CAST(measured_at AS DATE) AS d,
                                row_number() OVER (PARTITION BY person_id, CAST(measured_at AS DATE)
                                                   ORDER BY measured_at, measurement_id) AS rn FROM manual m) q
          WHERE rn = 1),
means AS (SELECT a.scan_id,
                 avg(r.float_value) FILTER (WHERE r.model_id = 'height_depth_a') AS sh,
                 avg(r.float_value) FILTER (WHERE r.model_id = 'weight_depth_a') AS sw
          FROM artifact_results r JOIN art a USING (artifact_id)
          WHERE r.model_id IN ('height_depth_a', 'weight_depth_a') AND r.float_value IS NOT NULL
            AND NOT isnan(r.float_value)
          GROUP BY a.scan_id),
x AS (SELECT t.age_days, t.height AS mh, t.weight AS mw, means.sh, means.sw,
             CASE WHEN lower(trim(p.sex)) IN ('f', 'female') THEN 'F' WHEN lower(trim(p.sex)) IN ('m', 'male') THEN 'M' END AS sex
      FROM means JOIN scan s USING (scan_id) JOIN truth t ON t.person_id = s.person_id AND t.d = s.d
      LEFT JOIN persons p ON p.person_id = s.person_id),
c AS (SELECT *,
        CASE WHEN mh BETWEEN 45 AND 120 THEN CASE WHEN age_days <= 731 AND mh > 110 THEN 'wfh' WHEN age_days <= 731 THEN 'wfl'
             WHEN age_days > 731 AND mh < 65 THEN 'wfl' WHEN age_days > 731 THEN 'wfh' END END AS cm,
        CASE WHEN sh BETWEEN 45 AND 120 THEN CASE WHEN age_days <= 731 AND sh > 110 THEN 'wfh' WHEN age_days <= 731 THEN 'wfl'
             WHEN age_days > 731 AND sh < 65 THEN 'wfl' WHEN age_days > 731 THEN 'wfh' END END AS cs
      FROM x),
z AS (SELECT {_lms("c.mw", "a.l", "a.m", "a.s")} AS zm, {_lms("c.sw", "b.l", "b.m", "b.s")} AS zs
      FROM c JOIN growth_standards a ON a.chart = c.cm AND a.sex = c.sex AND a.key = CAST(round(round_even(c.mh, 1) * 10) AS INTEGER)
             JOIN growth_standards b ON b.chart = c.cs AND b.sex = c.sex AND b.key = CAST(round(round_even(c.sh, 1) * 10) AS INTEGER)),
k AS (SELECT count(*) FILTER (WHERE zm < -2 AND zs < -2) AS tp, count(*) FILTER (WHERE zm >= -2 AND zs < -2) AS fp,
             count(*) FILTER (WHERE zm >= -2 AND zs >= -2) AS tn, count(*) FILTER (WHERE zm < -2 AND zs >= -2) AS fn
      FROM z WHERE zm IS NOT NULL AND zs IS NOT NULL),
r AS (SELECT *, tp / nullif(tp + fn, 0)::DOUBLE AS sens, tn / nullif(tn + fp, 0)::DOUBLE AS spec FROM k)
SELECT tp, fp, tn, fn, sens AS sensitivity, spec AS specificity, tp / nullif(tp + fp, 0)::DOUBLE AS precision,
       tn / nullif(tn + fn, 0)::DOUBLE AS npv, fn / nullif(fn + tp, 0)::DOUBLE AS miss_rate,
       fp / nullif(fp + tn, 0)::DOUBLE AS fall_out, fp / nullif(fp + tp, 0)::DOUBLE AS fdr,
       fn / nullif(fn + tn, 0)::DOUBLE AS for_rate, sens / nullif(1 - spec, 0) AS lr_pos,
       (1 - sens) / nullif(spec, 0) AS lr_neg, tp / nullif(tp + fn + fp, 0)::DOUBLE AS threat,
       2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE AS f1
FROM r
"""

POSTURE_CLASSIFIER_REPORT = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id FROM artifacts ORDER BY artifact_id),
x AS (SELECT CAST(floor(s.scan_type / 100) AS INTEGER) = 1 AS actual, r.float_value AS score
      FROM artifact_results r JOIN a USING (artifact_id) JOIN scans s ON s.scan_id = a.scan_id
      WHERE r.model_id = 'standing_laying_v2' AND r.float_value IS NOT NULL AND NOT isnan(r.float_value)
        AND CAST(floor(s.scan_type / 100) AS INTEGER) IN (1, 2)),
k AS (SELECT count(*) FILTER (WHERE actual AND score >= 0.5) AS tp, count(*) FILTER (WHERE NOT actual AND score >= 0.5) AS fp,
             count(*) FILTER (WHERE NOT actual AND score < 0.5) AS tn, count(*) FILTER (WHERE actual AND score < 0.5) AS fn FROM x),
au AS (SELECT (count(*) FILTER (WHERE p.score > n.score) + 0.5 * count(*) FILTER (WHERE p.score = n.score))
              / (SELECT count(*) FILTER (WHERE actual) * count(*) FILTER (WHERE NOT actual) FROM x) AS auc
       FROM x p JOIN x n ON p.actual AND NOT n.actual)
SELECT tp, fp, tn, fn, (tp + tn) / nullif(tp + tn + fp + fn, 0)::DOUBLE AS accuracy,
       tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE AS f1, auc
FROM k, au
"""

PENDING_POSE_ARTIFACTS = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id, file_path FROM artifacts
           WHERE format IN ('rgb', 'image/jpeg') AND status = 204 ORDER BY artifact_id)
SELECT a.artifact_id, a.scan_id, a.file_path FROM a JOIN scans s USING (scan_id)
WHERE NOT coalesce(starts_with(lower(trim(s.scan_version)), 'v0.8'), false)
  AND a.artifact_id NOT IN (SELECT artifact_id FROM artifact_results WHERE model_id = 'pose_hr_v1')
"""

GATED_DETECTIONS = """
WITH a AS (SELECT DISTINCT ON (artifact_id) artifact_id, scan_id FROM artifacts
           WHERE format IN ('rgb', 'image/jpeg') ORDER BY artifact_id),
r AS (SELECT artifact_id,
             max(CASE WHEN model_id = 'face_detect_v1' AND NOT isnan(float_value) THEN float_value END) AS faces,
             max(CASE WHEN model_id = 'pose_hr_v1' AND json_valid(json_value)
                           AND json_extract(json_value, '$.pose_result') IS NOT NULL
                      THEN CAST(json_extract(json_value, '$.no_of_body_pose_detected') AS INTEGER) END) AS persons
      FROM artifact_results WHERE model_id IN ('face_detect_v1', 'pose_hr_v1') GROUP BY artifact_id),
x AS (SELECT r.artifact_id, s.scan_type, r.faces, r.persons,
             CASE WHEN s.scan_type IN (100, 200) AND NOT coalesce(r.faces = 1, false) THEN 'face_count'
                  WHEN NOT coalesce(r.persons = 1, false) THEN 'person_count' END AS reject_reason
      FROM r JOIN a USING (artifact_id) LEFT JOIN scans s ON s.scan_id = a.scan_id)
SELECT artifact_id, scan_type, faces, persons, reject_reason IS NULL AS accepted, reject_reason FROM x
"""

HEIGHT_ERRORS_WITH_POSE_SCORES = _pred("height", "height") + """,
dep AS (SELECT artifact_id, scan_id, round(device_seconds, 2) AS t FROM art
        WHERE format IN ('depth', 'application/zip') AND status = 204),
col AS (SELECT artifact_id AS colour_id, scan_id, round(device_seconds, 2) AS t FROM art
        WHERE format IN ('rgb', 'image/jpeg') AND status = 204),
pose AS (SELECT result_id AS pose_result_id, artifact_id AS colour_id, json_value,
                CAST(json_extract(json_value, '$.no_of_body_pose_detected') AS INTEGER) AS n_persons
         FROM artifact_results WHERE model_id = 'pose_hr_v1' AND json_valid(json_value)
           AND json_extract(json_value, '$.pose_result') IS NOT NULL)
SELECT pred.result_id AS depth_result_id, pose.pose_result_id, pred.model_id, pred.abs_error, pose.n_persons,
       CAST(json_extract(pose.json_value, '$.pose_result[0].body_pose_score') AS DOUBLE) AS body_pose_score, """ + \
    ",\n       ".join(f"TRY_CAST(json_extract(pose.json_value, '$.pose_result[0].key_points_prob[{i}].{j}.score') AS DOUBLE)"
                     f" AS score_{j}" for i, j in enumerate(_JOINT_NAMES)) + """
FROM pred JOIN dep USING (artifact_id) JOIN col ON col.scan_id = dep.scan_id AND col.t = dep.t
JOIN pose ON pose.colour_id = col.colour_id
"""

FILTER_IMPACT = f"""WITH {_BASE}, {_truth("height")},
colour AS (SELECT scan_id, order_number, min(artifact_id) AS colour_id FROM art
           WHERE format IN ('rgb', 'image/jpeg') AND order_number IS NOT NULL GROUP BY scan_id, order_number),
standing AS (SELECT artifact_id AS colour_id, max(float_value) AS score FROM artifact_results
             WHERE model_id = 'standing_laying_v2' GROUP BY artifact_id),
rows_ AS (
  SELECT a.artifact_id, a.scan_id, s.scan_type, r.float_value, t.truth,
         coalesce(CASE CAST(floor(s.scan_type / 100) AS INTEGER) WHEN 1 THEN st.score WHEN 2 THEN 1 - st.score END
                  <= 0.9, false) AS dropped
  FROM artifact_results r JOIN art a USING (artifact_id) JOIN scan s ON s.scan_id = a.scan_id
  JOIN truth t ON t.person_id = s.person_id AND t.d = s.d
  LEFT JOIN colour c ON c.scan_id = a.scan_id AND c.order_number = a.order_number
  LEFT JOIN standing st ON st.colour_id = c.colour_id
  WHERE r.model_id = 'height_depth_a' AND r.float_value IS NOT NULL AND NOT isnan(r.float_value)
    AND a.format IN ('depth', 'application/zip'))
SELECT scan_id, scan_type, count(DISTINCT artifact_id) AS n_artifacts,
       count(DISTINCT artifact_id) FILTER (WHERE dropped) AS n_dropped,
       abs(any_value(truth) - avg(float_value)) AS error_before,
       abs(any_value(truth) - avg(float_value) FILTER (WHERE NOT dropped)) AS error_after,
       count(*) FILTER (WHERE NOT dropped) = 0 AS emptied
FROM rows_ GROUP BY scan_id, scan_type
"""

# The fixed linear test model: 11.35 plus 100 times each of the 11 bone lengths
# (every fourth feature); the other weights are 0.
LINEAR_SKELETON_SCORES = f"""WITH b AS ({BONE_FEATURES})
SELECT artifact_id, 'linear_test' AS model_id,
       11.35 + 100 * (""" + " + ".join(f"features[{4 * i + 4}]" for i in range(11)) + """) AS predicted
FROM b
"""

FRAMES_PAIRED_BY_ORDER = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts ORDER BY artifact_id),
p AS (SELECT d.artifact_id AS depth_artifact_id, c.artifact_id AS rgb_artifact_id, d.scan_id,
             CAST(c.order_number - d.order_number AS INTEGER) AS order_gap, d.file_path AS depth_path, c.file_path AS rgb_path,
             d.person_id = c.person_id AS same,
             row_number() OVER (PARTITION BY d.artifact_id ORDER BY abs(c.order_number - d.order_number), c.order_number,
                                c.artifact_id) AS k
      FROM a d JOIN a c ON c.scan_id = d.scan_id AND abs(c.order_number - d.order_number) <= 1
      WHERE d.format IN ('depth', 'application/zip') AND c.format IN ('rgb', 'image/jpeg'))
SELECT depth_artifact_id, rgb_artifact_id, scan_id, order_gap, depth_path, rgb_path FROM p WHERE k = 1 AND same
"""

ARTIFACTS_WITH_FILES = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts ORDER BY artifact_id)
SELECT artifact_id, file_path AS stored_path, 'capture' AS kind, scan_id, person_id FROM a
WHERE file_path IN (SELECT file_path FROM captures)
UNION ALL
SELECT artifact_id, s.file_path, 'skeleton', scan_id, person_id
FROM a JOIN (SELECT DISTINCT file_path FROM skeletons) s
  ON CAST(artifact_id AS VARCHAR) = regexp_extract(s.file_path, '([^/]+)\\.obj$', 1)
"""

NUTRITION_PREVALENCE = f"""
WITH c AS ({CLASSIFY_NUTRITION}), z AS ({GROWTH_ZSCORES}),
m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements ORDER BY measurement_id),
r AS (SELECT c.*, CAST(date_trunc('quarter', m.measured_at) AS DATE) AS quarter_start, coalesce(z.sex, 'unknown') AS sex,
             CASE WHEN z.age_days <= 730 THEN 'up_to_730' ELSE 'above_730' END AS age_group,
             row_number() OVER (PARTITION BY c.person_id, date_trunc('quarter', m.measured_at)
                                ORDER BY m.measured_at DESC, measurement_id DESC) AS k
      FROM c JOIN z USING (measurement_id) JOIN m USING (measurement_id)
      WHERE z.age_days BETWEEN 1 AND 1825 AND (m.height IS NULL OR (m.height > 45 AND m.height <= 120))
        AND (m.weight IS NULL OR (m.weight > 0 AND m.weight <= 40)))
SELECT quarter_start, sex, age_group, count(*) AS n_children,
       100 * avg(CAST(stunting <> 'healthy' AS INTEGER)) AS pct_stunted,
       100 * avg(CAST(underweight <> 'healthy' AS INTEGER)) AS pct_underweight,
       100 * avg(CAST(acute <> 'healthy' AS INTEGER)) AS pct_acute, 100 * avg(CAST(acute = 'SAM' AS INTEGER)) AS pct_sam
FROM r WHERE k = 1 GROUP BY ALL
"""

GROWTH_TRAJECTORIES = f"""
WITH g AS ({GROWTH_ZSCORES}),
d AS (
  SELECT DISTINCT ON (m.person_id, CAST(m.measured_at AS DATE)) m.person_id, CAST(m.measured_at AS DATE) AS visit_date,
         m.measurement_id, m.height, g.z_lhfa, g.z_wfs
  FROM measurements m JOIN g USING (measurement_id)
  WHERE m.type = 'manual' AND m.height > 45 AND m.height <= 120 AND (m.weight IS NULL OR (m.weight > 0 AND m.weight <= 40))
  ORDER BY m.person_id, CAST(m.measured_at AS DATE), m.measured_at, m.measurement_id)
SELECT person_id, visit_date, CAST(row_number() OVER w AS INTEGER) AS visit_number, measurement_id, height, z_lhfa, z_wfs,
       CAST(visit_date - lag(visit_date) OVER w AS INTEGER) AS days_since_previous, height - lag(height) OVER w AS height_gain,
       z_lhfa - lag(z_lhfa) OVER w AS change_lhfa, z_wfs - lag(z_wfs) OVER w AS change_wfs
FROM d WINDOW w AS (PARTITION BY person_id ORDER BY visit_date)
"""

MERGED_REGISTRATIONS = r"""
WITH p AS (
  SELECT DISTINCT ON (person_id) person_id, data_category,
         CASE WHEN regexp_matches(qr_code, '\S') THEN 'code ' || qr_code ELSE 'person ' || person_id END AS child
  FROM persons ORDER BY person_id),
c AS (
  SELECT person_id, data_category AS own, min(person_id) OVER w AS child_id, count(*) OVER w AS n_registrations,
         count(*) FILTER (data_category = 'Test') OVER w AS tests, count(*) FILTER (data_category = 'Train') OVER w AS trains
  FROM p WINDOW w AS (PARTITION BY child)),
r AS (SELECT *, CASE WHEN tests > 0 THEN 'Test' WHEN trains > 0 THEN 'Train' END AS data_category FROM c)
SELECT person_id, child_id, n_registrations, data_category, data_category IS DISTINCT FROM own AS moved FROM r
"""

QUALITY_COHORT = """
WITH a AS (SELECT DISTINCT ON (artifact_id) * FROM artifacts WHERE format IN ('depth', 'application/zip') ORDER BY artifact_id),
m AS (
  SELECT DISTINCT ON (person_id, CAST(measured_at AS DATE)) *, CAST(measured_at AS DATE) AS day FROM measurements
  WHERE type = 'manual' AND height IS NOT NULL AND weight IS NOT NULL AND NOT isnan(height) AND NOT isnan(weight)
    AND age_days BETWEEN 182.5 AND 1825
  ORDER BY person_id, CAST(measured_at AS DATE), measured_at, measurement_id)
SELECT a.artifact_id, a.scan_id, s.person_id, s.scan_type, s.scan_type < 200 AS standing,
       CASE a.tag WHEN 'good' THEN 1 ELSE 0 END AS quality,
       CASE WHEN lower(trim(p.sex)) IN ('m', 'male') THEN 1 ELSE 0 END AS sex_code, m.age_days, m.height, m.weight, m.muac
FROM a JOIN scans s USING (scan_id) JOIN persons p ON p.person_id = s.person_id
JOIN m ON m.person_id = s.person_id AND m.day = CAST(s.started_at AS DATE)
WHERE p.data_category = 'Train' AND a.tag IN ('good', 'bad') AND s.scan_type IN (100, 101, 102, 200, 201, 202)
  AND lower(trim(p.sex)) IN ('f', 'female', 'm', 'male')
"""

SCAN_DIAGNOSES = f"""
WITH art AS (SELECT DISTINCT artifact_id, scan_id FROM artifacts),
r AS (SELECT art.scan_id, model_id, float_value AS v, s.person_id, s.scan_type, CAST(s.started_at AS DATE) AS d
      FROM artifact_results JOIN art USING (artifact_id) JOIN scans s ON s.scan_id = art.scan_id
      WHERE float_value IS NOT NULL AND NOT isnan(float_value)),
h AS (SELECT scan_id, person_id, d, count(*) AS n_heights, round(avg(v), 9) AS height FROM r
      WHERE model_id = 'height_depth_a' AND v >= 45 AND v <= 130 AND NOT (scan_type BETWEEN 200 AND 299 AND v > 100)
      GROUP BY ALL),
w AS (SELECT scan_id, round(avg(v), 9) AS weight FROM r WHERE model_id = 'weight_depth_a' AND v > 0 GROUP BY scan_id),
measurements AS (
  SELECT h.scan_id AS measurement_id, h.person_id, 'manual' AS type, n_heights, height, weight,
         CASE WHEN d >= birth_date THEN CAST(d - birth_date AS INTEGER) END AS age_days
  FROM h LEFT JOIN w USING (scan_id) LEFT JOIN persons p ON p.person_id = h.person_id),
z AS ({GROWTH_ZSCORES})
SELECT measurement_id AS scan_id, z.person_id, z.age_days, n_heights, height, weight, z_wfa, z_lhfa, z_wfs,
       CASE WHEN z_wfs < -3 THEN 'SAM' WHEN z_wfs < -2 THEN 'MAM' WHEN z_wfs IS NOT NULL THEN 'healthy' END AS acute
FROM z JOIN measurements USING (measurement_id)
"""

MALNUTRITION_ALERTS = f"""
WITH given AS (SELECT DISTINCT ON (measurement_id) * FROM measurements WHERE type = 'manual' ORDER BY measurement_id),
classed AS (
  WITH measurements AS (SELECT * REPLACE (CASE WHEN weight > 0 THEN weight END AS weight) FROM given)
  SELECT * FROM ({CLASSIFY_NUTRITION}) q),
latest AS (SELECT c.person_id, measurement_id, measured_at, acute,
                  row_number() OVER (PARTITION BY c.person_id ORDER BY measured_at DESC, measurement_id DESC) AS rn
           FROM classed c JOIN given USING (measurement_id) WHERE acute IS NOT NULL)
SELECT person_id, measurement_id, measured_at, acute FROM latest WHERE rn = 1 AND acute <> 'healthy'
"""

NEAREST_HEIGHT_ERROR_BY_REGION = """
WITH m AS (SELECT DISTINCT ON (measurement_id) * FROM measurements
           WHERE height IS NOT NULL AND NOT isnan(height) ORDER BY measurement_id),
pairs AS (
  SELECT trim(a.type) AS app_type, b.longitude, abs(b.height - a.height) AS e,
         row_number() OVER (PARTITION BY a.measurement_id
                            ORDER BY abs(epoch_us(a.measured_at) - epoch_us(b.measured_at)), b.measured_at, b.measurement_id) AS rn
  FROM m a JOIN m b USING (person_id)
  WHERE a.type <> 'manual' AND a.latitude IS NOT NULL AND NOT isnan(a.latitude)
    AND b.type = 'manual' AND b.longitude IS NOT NULL AND NOT isnan(b.longitude))
SELECT app_type, CASE WHEN longitude < 75 THEN 'below_75' WHEN longitude <= 79 THEN '75_to_79' ELSE 'above_79' END AS band,
       count(*) AS n_pairs, avg(e) AS mean_error, median(e) AS median_error
FROM pairs WHERE rn = 1 AND longitude > 67 AND longitude < 90 GROUP BY ALL
"""
