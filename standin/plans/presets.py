"""The hospital-episode preset: source tables, families and their recipes.

Episode tables come in three families: inpatient episodes (``apc``),
outpatient appointments (``op``) and emergency attendances (``ae``). A patient
is the entity; episodes, appointments and attendances are its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.operators.profile import TableSpec

# Source table of each family, as the records feed delivers it.
SOURCE_TABLES = {
    "inpatient_episodes": "apc",
    "outpatient_appointments": "op",
    "emergency_attendances": "ae",
}

# Fields that hold a patient's keys; they may only appear as relationship rows.
KEY_FIELDS = ("patient_id", "epikey", "attendkey", "aekey")

# Fields where a postcode-shaped value is expected (organisation codes), so the
# postcode scan skips them.
POSTCODE_EXEMPT_FIELDS = ("procode", "referorg", "purcode", "gpprac")

ENTITY_KEY = "patient_id"


def family_spec(specs: DataFrame, family: str, table_name: str) -> TableSpec:
    """The TableSpec for ``family`` from a table_specs frame (first row of the family).

    Exclusions are the union over the family's rows. One row per family is
    read back, so the driver sees configuration, never data.
    """
    rows = specs.where(F.col("family") == family).orderBy("table_name").collect()
    if not rows:
        raise KeyError(f"no table_specs rows for family {family!r}")
    excluded = sorted({f for r in rows for f in (r["excluded_fields"] or [])})
    r = rows[0]
    return TableSpec(
        table_name=table_name,
        family=family,
        primary_key=r["primary_key"],
        entity_key=r["entity_key"],
        foreign_key=r["foreign_key"],
        excluded_fields=tuple(excluded),
    )


def table_spec(specs: DataFrame, table_name: str) -> TableSpec:
    """The TableSpec of one profiled table named in table_specs."""
    rows = specs.where(F.col("table_name") == table_name).collect()
    if not rows:
        raise KeyError(f"no table_specs row for {table_name!r}")
    r = rows[0]
    return TableSpec(
        table_name=table_name,
        family=r["family"],
        primary_key=r["primary_key"],
        entity_key=r["entity_key"],
        foreign_key=r["foreign_key"],
        excluded_fields=tuple(r["excluded_fields"] or ()),
    )


# --------------------------------------------------------------------------- published family schemas

def _fields(names: list[str], dtype: T.DataType) -> list[T.StructField]:
    return [T.StructField(n, dtype) for n in names]


def _numbered(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{i:02d}" for i in range(1, n + 1)]


_S, _I, _L, _D, _F = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.DoubleType()

# Columns a generated table carries before derivation, per family: the
# source's columns without delivery metadata and sensitive contact fields.
BASE_SCHEMAS = {
    "apc": T.StructType(
        _fields(["epikey"], _L)
        + _fields(["patient_id", "susrecid", "fyear", "procode"], _S)
        + _fields(["admidate", "epistart", "epiend", "disdate", "elecdate"], _D)
        + _fields(["mydob", "sex", "ethnos", "admimeth", "admisorc", "classpat", "dismeth", "disdest"], _S)
        + _fields(["epiorder"], _I)
        + _fields(["epistat", "mainspef", "tretspef"], _S)
        + _fields(["startage", "epidur"], _I)
        + _fields(["alcfrac"], _F)
        + _fields(_numbered("diag_4_", 20) + _numbered("opertn_4_", 24), _S)
    ),
    "op": T.StructType(
        _fields(["attendkey"], _L)
        + _fields(["patient_id", "attendid", "procode"], _S)
        + _fields(["apptdate"], _D)
        + _fields(["apptage"], _I)
        + _fields(
            ["sex", "ethnos", "attended", "firstatt", "stafftyp", "priority", "refsourc", "mainspef", "tretspef", "preferer"], _S
        )
        + _fields(_numbered("diag_4_", 12) + _numbered("opertn_4_", 24), _S)
    ),
    "ae": T.StructType(
        _fields(["aekey"], _L)
        + _fields(["patient_id", "procode"], _S)
        + _fields(["arrivaldate"], _D)
        + _fields(["arrivaltime"], _S)
        + _fields(["arrivalage"], _I)
        + _fields(["sex", "ethnos", "aearrivalmode", "aeattenddisp", "aedepttype", "aepatgroup"], _S)
        + _fields(_numbered("diag_", 12) + _numbered("treat_", 12), _S)
    ),
}

# Derived columns each family's recipe adds.
DERIVED_FIELDS = {
    "apc": _fields(["startage_calc"], _F)
    + _fields(_numbered("diag_3_", 20) + _numbered("opertn_3_", 24), _S)
    + _fields(["diag_4_concat", "diag_3_concat", "opertn_4_concat", "opertn_3_concat"], _S)
    + _fields(["diag_count", "opertn_count"], _I),
    "op": _fields(["apptage_calc"], _F)
    + _fields(_numbered("diag_3_", 12) + _numbered("opertn_3_", 24), _S)
    + _fields(["diag_4_concat", "diag_3_concat", "opertn_4_concat", "opertn_3_concat"], _S)
    + _fields(["diag_count", "opertn_count"], _I),
    "ae": _fields(["arrivalage_calc"], _F) + _fields(_numbered("diag3_", 12) + _numbered("treat3_", 12), _S),
}

FAMILY_SCHEMAS = {f: T.StructType(BASE_SCHEMAS[f].fields + DERIVED_FIELDS[f]) for f in BASE_SCHEMAS}
