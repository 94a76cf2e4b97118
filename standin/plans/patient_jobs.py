"""The table of unique patients that the episode tables imply."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.plans.presets import ENTITY_KEY
from standin.sources.tables import read_table

#: Per episode table its record key, the count that it gives, and the patient's own fields in it.
EPISODES = {
    "inpatient_episodes": ("epikey", "n_inpatient", ["mydob", "sex", "ethnos"]),
    "outpatient_appointments": ("attendkey", "n_outpatient", ["sex", "ethnos"]),
    "emergency_attendances": ("aekey", "n_emergency", ["sex", "ethnos"]),
}
FIELDS = ["mydob", "sex", "ethnos"]


def patient_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per patient of any episode table, the parent that all three join to.

    Each field holds the patient's most common value over all records, the smallest text of equals. ``disputed``
    names the fields in which a patient's records differ. Records and values are counted before patients are brought
    together, so a patient with very many records is a few rows by then.
    """
    counts, values = [], []
    for table, (key, count, fields) in EPISODES.items():
        df = read_table(spark, root, table)
        own = df.groupBy(ENTITY_KEY).agg(F.count_distinct(key).alias("n"))
        counts.append(own.select(ENTITY_KEY, *[(F.col("n") if c == count else F.lit(0)).cast("long").alias(c) for _, c, _ in EPISODES.values()]))
        cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        values.append(df.select(ENTITY_KEY, F.inline(cells)).where("value IS NOT NULL"))
    seen = reduce(DataFrame.unionByName, values).groupBy(ENTITY_KEY, "field", "value").agg(F.count(F.lit(1)).alias("n"))
    modes = seen.groupBy(ENTITY_KEY, "field").agg(F.min(F.struct((-F.col("n")).alias("n"), "value"))["value"].alias("mode"), (F.count(F.lit(1)) > 1).alias("disputed"))
    wide = modes.groupBy(ENTITY_KEY).agg(
        *[F.max(F.when(F.col("field") == f, F.col("mode"))).alias(f) for f in FIELDS],
        F.sort_array(F.collect_list(F.when(F.col("disputed"), F.col("field")))).alias("disputed"),
    )
    totals = [F.sum(c).alias(c) for _, c, _ in EPISODES.values()]
    patients = reduce(DataFrame.unionByName, counts).groupBy(ENTITY_KEY).agg(*totals)
    joined = patients.join(wide, ENTITY_KEY, "left").withColumn("disputed", F.coalesce("disputed", F.array().cast("array<string>")))
    return joined.select(ENTITY_KEY, *FIELDS, *[c for _, c, _ in EPISODES.values()], "disputed")


PATIENT_TABLE_SQL = """
WITH cells AS (
  SELECT patient_id, UNNEST(['mydob', 'sex', 'ethnos']) AS field, UNNEST([mydob, sex, ethnos]) AS value FROM inpatient_episodes
  UNION ALL SELECT patient_id, UNNEST(['sex', 'ethnos']), UNNEST([sex, ethnos]) FROM outpatient_appointments
  UNION ALL SELECT patient_id, UNNEST(['sex', 'ethnos']), UNNEST([sex, ethnos]) FROM emergency_attendances
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id, field ORDER BY n DESC, value) AS place, COUNT(*) OVER (PARTITION BY patient_id, field) AS held
  FROM (SELECT patient_id, field, value, COUNT(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
), ids AS (
  SELECT patient_id FROM inpatient_episodes UNION SELECT patient_id FROM outpatient_appointments UNION SELECT patient_id FROM emergency_attendances
)
SELECT i.patient_id, MAX(value) FILTER (field = 'mydob') AS mydob, MAX(value) FILTER (field = 'sex') AS sex, MAX(value) FILTER (field = 'ethnos') AS ethnos,
  COALESCE(ANY_VALUE(a.n), 0) AS n_inpatient, COALESCE(ANY_VALUE(o.n), 0) AS n_outpatient, COALESCE(ANY_VALUE(e.n), 0) AS n_emergency,
  COALESCE(LIST(field ORDER BY field) FILTER (held > 1), []) AS disputed
FROM ids i LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r USING (patient_id)
LEFT JOIN (SELECT patient_id, COUNT(DISTINCT epikey) AS n FROM inpatient_episodes GROUP BY 1) a USING (patient_id)
LEFT JOIN (SELECT patient_id, COUNT(DISTINCT attendkey) AS n FROM outpatient_appointments GROUP BY 1) o USING (patient_id)
LEFT JOIN (SELECT patient_id, COUNT(DISTINCT aekey) AS n FROM emergency_attendances GROUP BY 1) e USING (patient_id)
GROUP BY ALL
"""
