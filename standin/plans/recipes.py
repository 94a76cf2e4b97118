"""Derivation recipes of the three episode families.

A recipe adds the derived columns a family's published schema carries: ages,
short codes, joined codes and code counts. Dates are put in order first, so
ages are computed from the ordered dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.functions import derive as D


def numbered(prefix: str, n: int) -> list[str]:
    """``prefix01`` .. ``prefixNN``."""
    return [f"{prefix}{i:02d}" for i in range(1, n + 1)]


APC_DATES = ["elecdate", "admidate", "epistart", "epiend", "disdate"]
APC_DIAG = numbered("diag_4_", 20)
APC_OPER = numbered("opertn_4_", 24)
OP_DIAG = numbered("diag_4_", 12)
OP_OPER = numbered("opertn_4_", 24)
AE_DIAG = numbered("diag_", 12)
AE_TREAT = numbered("treat_", 12)


def recipe_steps(family: str, columns: list[str]) -> list[list]:
    """A family's recipe as a list of projections (lists of Columns) over ``columns``.

    Building the Column objects once per family lets many tables of the same
    family share them: applying a step is one ``select`` with no new
    expression construction. Columns other than the recipe's pass through.
    """
    cols = list(columns)
    steps: list[list] = []
    if family == "apc":
        dates = [c for c in APC_DATES if c in cols]
        # Sorting (is NULL, value) pairs puts NULLs last with the built-in sort.
        pairs = F.sort_array(F.array(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in dates]))
        kept = [c for c in cols if c not in dates]
        steps.append([F.col(c) for c in kept] + [F.get(pairs, i)["v"].alias(c) for i, c in enumerate(dates)])
        cols = kept + dates
        birth = D.month_of_birth(F.col("mydob"))
        kept = [c for c in cols if c not in ("startage", "startage_calc")]
        steps.append(
            [F.col(c) for c in kept]
            + [
                D.age_code(F.col("admidate"), birth).alias("startage"),
                D.fractional_age(F.col("admidate"), birth).alias("startage_calc"),
            ]
        )
        cols = kept + ["startage", "startage_calc"]
        steps.append([F.col(c) for c in cols] + _family_exprs(APC_DIAG, "diag_3_", "diag") + _family_exprs(APC_OPER, "opertn_3_", "opertn"))
    elif family == "op":
        steps.append(
            [F.col(c) for c in cols]
            + [D.decode_age_code(F.col("apptage")).alias("apptage_calc")]
            + _family_exprs(OP_DIAG, "diag_3_", "diag")
            + _family_exprs(OP_OPER, "opertn_3_", "opertn")
        )
    elif family == "ae":
        steps.append(
            [F.col(c) for c in cols]
            + [D.decode_age_code(F.col("arrivalage")).alias("arrivalage_calc")]
            + [F.substring(F.col(c), 1, 3).alias(f"diag3_{c[-2:]}") for c in AE_DIAG]
            + [F.substring(F.col(c), 1, 3).alias(f"treat3_{c[-2:]}") for c in AE_TREAT]
        )
    return steps


def _family_exprs(long_cols: list[str], short_prefix: str, name: str) -> list:
    """Short codes, joined codes (full and short) and the code count of one code family."""
    short = [F.substring(F.col(c), 1, 3) for c in long_cols]
    return (
        [s.alias(f"{short_prefix}{c[-2:]}") for s, c in zip(short, long_cols)]
        + [
            D.concat_codes([F.col(c) for c in long_cols]).alias(f"{name}_4_concat"),
            D.concat_codes(short).alias(f"{name}_3_concat"),
            D.count_codes([F.col(c) for c in long_cols]).alias(f"{name}_count"),
        ]
    )


def apply_steps(df: DataFrame, steps: list[list]) -> DataFrame:
    """Apply recipe projections in order."""
    for step in steps:
        df = df.select(*step)
    return df


def derive_apc(df: DataFrame) -> DataFrame:
    """Inpatient recipe: ordered dates, age at admission (code and fraction), diagnosis and procedure families."""
    return apply_steps(df, recipe_steps("apc", df.columns))


def derive_op(df: DataFrame) -> DataFrame:
    """Outpatient recipe: fractional age at appointment, diagnosis and procedure families."""
    return apply_steps(df, recipe_steps("op", df.columns))


def derive_ae(df: DataFrame) -> DataFrame:
    """Emergency recipe: fractional age at arrival, short diagnosis and treatment codes."""
    return apply_steps(df, recipe_steps("ae", df.columns))


RECIPES = {"apc": derive_apc, "op": derive_op, "ae": derive_ae}


def apply_derivations(df: DataFrame, family: str) -> DataFrame:
    """Apply a family's recipe; an unknown family has none."""
    recipe = RECIPES.get(family)
    return recipe(df) if recipe else df
