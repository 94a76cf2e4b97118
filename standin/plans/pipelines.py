"""End-to-end jobs: profile a dataset, generate stand-in tables, run the release cycle.

Each is one entry point taking locations and settings. They read and write
folders of Parquet tables; the profile store is partitioned by table_name and
only the slices of tables handled in a run are replaced, so a rerun after a
stop is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.operators import generate as G
from standin.operators.compare import check_outputs
from standin.operators.profile import TableSpec, profile_table
from standin.operators.reshape import check_no_excluded, conform_schema, kinds_for
from standin.operators.review import review_profile
from standin.operators.sampling import Guide
from standin.plans.recipes import apply_steps
from standin.plans.presets import (
    BASE_SCHEMAS,
    FAMILY_SCHEMAS,
    KEY_FIELDS,
    POSTCODE_EXEMPT_FIELDS,
    SOURCE_TABLES,
    family_spec,
)
from standin.schema import (
    CATEGORICAL,
    CONTINUOUS,
    DATE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    DISCRETE,
    PROFILE_SCHEMA,
)
from standin.sources.storage import path_exists
from standin.sources.store import Release, release_profile, write_profile_slices
from standin.sources.tables import read_profile_store, read_table, table_path

log_ = logging.getLogger(__name__)

STATUS_SCHEMA = "table_name string, status string"

# Independent table jobs submitted at once by the dataset-level jobs.
TABLES_IN_FLIGHT = 4


# --------------------------------------------------------------------------- profiling


def profile_dataset(
    spark: SparkSession,
    source_root: str,
    store_path: str,
    specs: DataFrame,
    kind_overrides: DataFrame,
    sources: Mapping[str, str] = SOURCE_TABLES,
    minimum: int = 5,
    rounding: int = 5,
) -> DataFrame:
    """Profile each source table (name to family) into the store; one status row per table.

    A table absent from ``source_root`` is skipped with status 'absent'.
    Excluded fields are dropped before profiling, and the run fails if any
    reaches a field-profile row. The profile of each table is checkpointed
    (it is small) so the leak check and the write share one computation.
    """
    def one(name: str, family: str) -> tuple:
        if not path_exists(spark, table_path(source_root, name)):
            return (name, "absent")
        df = read_table(spark, source_root, name)
        spec = family_spec(specs, family, name)
        kinds = kinds_for(df, kind_overrides)
        prof = profile_table(df, spec, kinds, name, minimum, rounding).checkpoint(eager=True)
        keys = {spec.primary_key, spec.entity_key, spec.foreign_key}
        check_no_excluded(prof.where(F.col("value_type") != "RELATIONSHIP"), spec.excluded_fields)
        check_no_excluded(prof.where(F.col("value_type") == "RELATIONSHIP"), set(spec.excluded_fields) - keys)
        return (name, prof)

    # Tables are profiled concurrently; each profile is small and checkpointed,
    # and all are written in one job that replaces only their partitions.
    with ThreadPoolExecutor(max_workers=TABLES_IN_FLIGHT) as pool:
        results = list(pool.map(lambda item: one(*item), sources.items()))
    profiles = [r[1] for r in results if not isinstance(r[1], str)]
    if profiles:
        combined = profiles[0]
        for p in profiles[1:]:
            combined = combined.unionByName(p)
        write_profile_slices(combined, store_path, [n for n, r in results if not isinstance(r, str)])
    status = [(name, r if isinstance(r, str) else "ok") for name, r in results]
    return spark.createDataFrame(status, STATUS_SCHEMA)


# --------------------------------------------------------------------------- generation


@dataclass(frozen=True)
class Guides:
    """Lookup tables for every kind, built once from a whole profile and shared by all tables."""

    plain: G.FieldTables
    mixes: Guide
    modes: Guide
    children: Guide


def build_guides(profile: DataFrame) -> Guides:
    """All lookup tables of a profile, built concurrently (each is a few small jobs)."""
    from standin.operators.sampling import build_guide

    rel = profile.where(F.col("value_type") == "RELATIONSHIP")
    with ThreadPoolExecutor(max_workers=4) as pool:
        plain = pool.submit(G.field_tables, profile)
        mixes = pool.submit(G.mix_guide, profile)
        modes = pool.submit(G.mode_guide, profile)
        children = pool.submit(build_guide, rel, ["table_name", "field_name"], ["value_numeric"])
        return Guides(plain=plain.result(), mixes=mixes.result(), modes=modes.result(), children=children.result())


def generate_table(
    spark: SparkSession,
    profile: DataFrame,
    spec: TableSpec,
    patterns: Sequence[tuple[str, str, bool]],
    n_entities: int,
    seed: int,
    guides: Guides | None = None,
    max_children: int | None = None,
    schema: T.StructType | None = None,
    recipe: Callable[[DataFrame], DataFrame] | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """One stand-in table from its profile slice alone.

    Spine of entities and records, per-entity fields, plain fields,
    identifiers, derived columns, then the target schema. Every step is a
    projection or a lookup on the spine; nothing shuffles it. A preset family
    brings its own recipe and schema; for any other table the caller may pass
    ``recipe`` and ``schema``, and without them gets the generated columns.

    Identifiers that are constant per entity depend on the seed and the entity
    alone, so tables generated with one seed can be joined on them. Record
    identifiers also depend on the table's name and differ between tables.
    """
    guides = guides or build_guides(profile)
    t = spec.table_name
    spine = G.generate_children(spark, n_entities, guides.children, t, spec.primary_key, seed, cap=max_children)
    if observation is not None:
        # Counted while the table is written: every patient has exactly one record 0.
        spine = spine.observe(
            observation,
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(F.col("record_id") == 0, 1).otherwise(0)).alias("n_entities"),
        )
    return fill_records(spark, spine, profile, spec, patterns, seed, guides, schema, recipe)


def fill_records(
    spark: SparkSession,
    spine: DataFrame,
    profile: DataFrame,
    spec: TableSpec,
    patterns: Sequence[tuple[str, str, bool]],
    seed: int,
    guides: Guides,
    schema: T.StructType | None = None,
    recipe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fill the records of a spine (``entity_id``, ``record_id``) as ``generate_table`` describes.

    Fields that the spine brings along keep the values that they have there.
    """
    t, given = spec.table_name, set(spine.columns)
    patterns = [p for p in patterns if p[0] not in given]
    fields = G.profile_fields_by_kind(
        profile, t, (CATEGORICAL, DISCRETE, DATE, CONTINUOUS, DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE)
    )
    fields = [(f, k) for f, k in fields if f not in given]
    out = spine
    for field, kind in fields:
        if kind == DEMOGRAPHIC_CATEGORICAL:
            out = G.generate_entity_mix(out, guides.mixes, t, field, seed)
        elif kind == DEMOGRAPHIC_DATE:
            out = G.generate_entity_mode(out, guides.modes, t, field, seed)
    family_cols = _family_columns(spark, spec.family, tuple(patterns), seed)
    out = out.withColumn("_table", F.lit(t)).withColumns(family_cols["ids"]).drop("_table") if family_cols["ids"] else out
    plain = [(f, k) for f, k in fields if k in (CATEGORICAL, DISCRETE, DATE, CONTINUOUS)]
    # Identifier columns replace drawn fields of the same name.
    plain = [(f, k) for f, k in plain if f not in {p[0] for p in patterns}]
    out = G.generate_fields(out, profile, t, ["entity_id", "record_id"], seed, fields=plain, tables=guides.plain)
    out = out.drop("entity_id", "record_id")
    base = BASE_SCHEMAS.get(spec.family)
    if base is None or schema is not None or recipe is not None:
        out = recipe(out) if recipe is not None else out
        return conform_schema(out, schema) if schema is not None else out
    out = apply_steps(conform_schema(out, base), family_cols["steps"])
    final = family_cols.get("final")
    if final is None:
        final = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name)
                 for f in FAMILY_SCHEMAS[spec.family].fields]
        family_cols["final"] = final
    return out.select(*final)


_FAMILY_COLUMNS: dict = {}


def _family_columns(spark: SparkSession, family: str, patterns: tuple, seed: int) -> dict:
    """Identifier and recipe Columns of a family, built once and shared by its tables.

    Column objects are plain expression trees, so one set serves every table
    of the family; only the table-specific draws are built per table.
    """
    key = (spark.sparkContext.applicationId, family, patterns, seed)
    if key not in _FAMILY_COLUMNS:
        from standin.functions.patterns import fill_pattern
        from standin.plans.recipes import recipe_steps

        ids = {}
        for field, pattern, per_entity in patterns:
            keys = ["entity_id"] if per_entity else ["_table", "entity_id", "record_id"]
            ids[field] = fill_pattern(pattern, keys, seed, f"id:{field}")
        base = BASE_SCHEMAS.get(family)
        steps = recipe_steps(family, [f.name for f in base.fields]) if base is not None else []
        _FAMILY_COLUMNS[key] = {"ids": ids, "steps": steps}
    return _FAMILY_COLUMNS[key]


def family_patterns(id_patterns: DataFrame, family: str) -> list[tuple[str, str, bool]]:
    """(field, pattern, per_entity) for a family; configuration rows only."""
    rows = id_patterns.where(F.col("family") == family).distinct().orderBy("field_name").collect()
    return [(r["field_name"], r["pattern"], bool(r["per_entity"])) for r in rows]


def generate_dataset(
    spark: SparkSession,
    profile: DataFrame,
    specs: Sequence[TableSpec],
    id_patterns: DataFrame,
    n_entities: int,
    seed: int,
    target_root: str,
    name_template: str = "{table_name}",
    max_children: int | None = None,
) -> DataFrame:
    """Generate and write one table per spec; one status row per table with rows and entities.

    Reads only the profile and configuration. A table with no profile rows is
    written empty. A failed write raises.
    """
    guides = build_guides(profile)
    profiled = {r["table_name"] for r in profile.select("table_name").distinct().collect()}
    patterns = {f: family_patterns(id_patterns, f) for f in sorted({s.family for s in specs})}

    def one(spec: TableSpec) -> tuple:
        out_path = f"{target_root}/{name_template.format(table_name=spec.table_name)}.parquet"
        if spec.table_name not in profiled:
            spark.createDataFrame([], FAMILY_SCHEMAS.get(spec.family, PROFILE_SCHEMA)).write.mode("overwrite").parquet(out_path)
            return (spec.table_name, 0, 0)
        obs = Observation(f"generated-{spec.table_name}")
        df = generate_table(spark, profile, spec, patterns[spec.family], n_entities, seed, guides, max_children, observation=obs)
        df.write.mode("overwrite").parquet(out_path)
        stats = obs.get
        return (spec.table_name, int(stats["n_rows"] or 0), int(stats["n_entities"] or 0))

    # Tables are independent jobs; running a few at once keeps the cluster busy
    # while each small job plans and commits. A failed write raises here.
    with ThreadPoolExecutor(max_workers=TABLES_IN_FLIGHT) as pool:
        status = list(pool.map(one, specs))
    return spark.createDataFrame(status, "table_name string, n_rows bigint, n_entities bigint")


def specs_from_table(specs: DataFrame) -> list[TableSpec]:
    """Every row of a table_specs frame as a TableSpec (configuration, a few rows)."""
    return [
        TableSpec(
            table_name=r["table_name"],
            family=r["family"],
            primary_key=r["primary_key"],
            entity_key=r["entity_key"],
            foreign_key=r["foreign_key"],
            excluded_fields=tuple(r["excluded_fields"] or ()),
        )
        for r in specs.orderBy("table_name").collect()
    ]


# --------------------------------------------------------------------------- round trip


def roundtrip_fidelity(
    spark: SparkSession, profile: DataFrame, table_name: str, n_rows: int, seed: int
) -> DataFrame:
    """Generate rows from a table's plain-kind profile, profile them again, and compare shares per value.

    Shares are weight over the field's total (zero weights left out, NULL
    values kept); generated shares are 0 for values never drawn.
    """
    from standin.operators.profile import profile_values
    from standin.operators.review import plain_number_text

    kinds = (CATEGORICAL, DISCRETE, DATE)
    src = profile.where((F.col("table_name") == table_name) & F.col("value_type").isin(list(kinds)))
    fields = G.profile_fields_by_kind(src, table_name, kinds)
    parts = max(spark.sparkContext.defaultParallelism, n_rows // 50_000)
    spine = spark.range(0, n_rows, 1, parts).withColumnRenamed("id", "row_id")
    generated = G.generate_fields(spine, src, table_name, ["row_id"], seed, fields=fields)
    # A field whose weights are all 0 or NULL has nothing to draw, so no generated column.
    reprofiled = profile_values(generated, {f: k for f, k in fields if f in generated.columns}, table_name, minimum=1, rounding=1)

    def shares(p: DataFrame, name: str) -> DataFrame:
        text = F.coalesce(F.col("value_string"), plain_number_text(F.col("value_numeric")), F.date_format("value_date", "yyyy-MM-dd"))
        merged = (
            p.where(F.col("weight") > 0)
            .select("field_name", text.alias("value"), "weight")
            .groupBy("field_name", "value")
            .agg(F.sum("weight").alias("w"))
        )
        from pyspark.sql import Window

        return merged.select(
            "field_name", "value", (F.col("w") / F.sum("w").over(Window.partitionBy("field_name"))).alias(name)
        )

    a = shares(src, "source_share")
    b = shares(reprofiled, "generated_share").withColumnRenamed("field_name", "_f").withColumnRenamed("value", "_v")
    joined = a.join(b, (F.col("field_name") == F.col("_f")) & F.col("value").eqNullSafe(F.col("_v")), "full_outer")
    return joined.select(
        F.coalesce("field_name", "_f").alias("field_name"),
        F.when(F.col("field_name").isNotNull(), F.col("value")).otherwise(F.col("_v")).alias("value"),
        F.coalesce("source_share", F.lit(0.0)).alias("source_share"),
        F.coalesce("generated_share", F.lit(0.0)).alias("generated_share"),
    )


# --------------------------------------------------------------------------- release cycle


CYCLE_STAGES = ["profile", "review", "release", "generate", "check"]
CYCLE_SCHEMA = "table_name string, stage string, status string, n_findings bigint"


def release_cycle(
    spark: SparkSession,
    source_root: str,
    config_root: str,
    work_root: str,
    release: Release,
    n_entities: int = 2000,
    seed: int = 1,
    sources: Mapping[str, str] = SOURCE_TABLES,
    max_children: int | None = None,
) -> DataFrame:
    """Profile, review, release, generate and check, stopping before release when the review finds anything.

    ``config_root`` holds table_specs, kind_overrides, id_patterns and the
    existing release_log. Progress is recorded per stage in
    ``work_root/cycle_state``, with the message of an error. A rerun skips
    stages that ended well and tries the others again; a release is logged
    once however often it is tried. Returns one row per (table, stage) reached.
    """
    state_path = f"{work_root}/cycle_state"
    store, released, log = f"{work_root}/profile_store", f"{work_root}/profile_released", f"{work_root}/release_log"
    generated_root = f"{work_root}/generated"
    specs = read_table(spark, config_root, "table_specs")
    overrides = read_table(spark, config_root, "kind_overrides")
    patterns = read_table(spark, config_root, "id_patterns")
    names = list(sources)

    def done() -> dict[str, list]:
        if not path_exists(spark, state_path):
            return {}
        rows = spark.read.parquet(state_path).where("status = 'ok'").distinct().collect()
        out: dict[str, list] = {}
        for r in rows:
            out.setdefault(r["stage"], []).append((r["table_name"], r["stage"], r["status"], r["n_findings"]))
        return {stage: own for stage, own in out.items() if len(own) == len(names)}

    def record(rows: list, message: str | None = None) -> None:
        state = spark.createDataFrame(rows, CYCLE_SCHEMA).withColumn("message", F.lit(message).cast("string"))
        state.coalesce(1).write.mode("append").parquet(state_path)

    finished = done()
    results: list = []
    for stage in CYCLE_STAGES:
        if stage in finished:
            results.extend(finished[stage])
            continue
        try:
            rows = _run_stage(
                spark, stage, names, sources, source_root, config_root, store, released, log, generated_root,
                specs, overrides, patterns, release, n_entities, seed, max_children,
            )
        except Exception as error:
            log_.exception("stage %s of the release cycle failed", stage)
            rows = [(t, stage, "failed", None) for t in names]
            record(rows, f"{type(error).__name__}: {error}")
            results.extend(rows)
            break
        record(rows)
        results.extend(rows)
        if any(r[2] != "ok" for r in rows):
            break
    return spark.createDataFrame(results, CYCLE_SCHEMA)


def _run_stage(spark, stage, names, sources, source_root, config_root, store, released, log, generated_root,
               specs, overrides, patterns, release, n_entities, seed, max_children) -> list:
    if stage == "profile":
        status = profile_dataset(spark, source_root, store, specs, overrides, sources).collect()
        return [(r["table_name"], stage, "ok" if r["status"] == "ok" else "failed", None) for r in status]
    if stage == "review":
        profile = read_profile_store(spark, store).where(F.col("table_name").isin(names))
        findings = review_profile(profile, specs, KEY_FIELDS, POSTCODE_EXEMPT_FIELDS)
        counts = {r["table_name"]: r["n"] for r in findings.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        return [(t, stage, "findings" if counts.get(t) else "ok", int(counts.get(t, 0))) for t in names]
    if stage == "release":
        if not path_exists(spark, released):
            write_profile_slices(spark.createDataFrame([], PROFILE_SCHEMA), released)
        if not path_exists(spark, log):
            read_table(spark, config_root, "release_log").write.parquet(log)
        profile = read_profile_store(spark, store)
        findings = review_profile(profile.where(F.col("table_name").isin(names)), specs, KEY_FIELDS, POSTCODE_EXEMPT_FIELDS)
        release_profile(spark, profile, released, log, names, release, findings).count()
        return [(t, stage, "ok", None) for t in names]
    if stage == "generate":
        profile = read_profile_store(spark, released).where(F.col("table_name").isin(names))
        table_specs = [family_spec(specs, sources[t], t) for t in names]
        generate_dataset(spark, profile, table_specs, patterns, n_entities, seed, generated_root, max_children=max_children)
        return [(t, stage, "ok", None) for t in names]
    if stage == "check":
        tables = {t: spark.read.parquet(f"{generated_root}/{t}.parquet") for t in names}
        expected = {t: FAMILY_SCHEMAS[sources[t]] for t in names}
        problems = {r["table_name"] for r in check_outputs(tables, expected).collect()}
        return [(t, stage, "failed" if t in problems else "ok", None) for t in names]
    raise ValueError(stage)

