"""Data-quality checks: row counts, not-null counts, named expectations, constraint gates and validation logs.

Every check is one aggregate pass that produces a small table of results; only the gate functions act on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A gate closed: at least one constraint is broken; nothing was written downstream."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("constraints failed: " + ", ".join(self.failed))


def failing(rule: Column) -> Column:
    """A rule fails when it is false or NULL."""
    return ~F.coalesce(rule, F.lit(False))


def not_null(col: str) -> Column:
    return F.col(col).isNotNull()


def check_results(df: DataFrame, expected_rows: int | None, not_null_cols: Sequence[str]) -> DataFrame:
    """Row-count and not-null checks as ``(check_name, expected, actual, passed)`` rows, from one pass."""
    one = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null_cols])
    expected = {"row_count": expected_rows, **{f"null_{c}": 0 for c in not_null_cols}}
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            (F.lit(exp).cast("bigint") if exp is not None else F.col("row_count")).alias("expected"),
            F.col(name).cast("bigint").alias("actual"),
        )
        for name, exp in expected.items()
    ]
    out = one.select(F.explode(F.array(*rows)).alias("c")).select("c.*")
    return out.withColumn("passed", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))


def rule_counts(df: DataFrame, rules: dict[str, Column], any_name: str = "any") -> DataFrame:
    """Rows failing each named rule (each evaluated on all rows), plus rows failing at least one."""
    fails = {name: failing(rule) for name, rule in rules.items()}
    any_fail = F.lit(False)
    for f in fails.values():
        any_fail = any_fail | f
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(f).alias(f"_f{i}") for i, f in enumerate(fails.values())],
        F.count_if(any_fail).alias("_fany"),
    )
    names = [*fails.keys(), any_name]
    cols = [*[f"_f{i}" for i in range(len(fails))], "_fany"]
    rows = [F.struct(F.lit(n).alias("rule_name"), F.col(c).alias("failed_rows")) for n, c in zip(names, cols)]
    out = one.select(F.explode(F.array(*rows)).alias("r"), "_rows").select("r.*", "_rows")
    return out.select("rule_name", "failed_rows", (F.col("_rows") - F.col("failed_rows")).alias("passed_rows"))


def expect_or_drop(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Keep rows passing every rule; a NULL result fails."""
    keep = F.lit(True)
    for rule in rules.values():
        keep = keep & F.coalesce(rule, F.lit(False))
    return df.filter(keep)


def constraint_counts(df: DataFrame, constraints: dict[str, Column], all_name: str = "all") -> DataFrame:
    """Violating rows per constraint plus rows breaking at least one; ``passed`` when there are none."""
    counts = rule_counts(df, constraints, all_name)
    return counts.select(
        F.col("rule_name").alias("constraint_name"),
        F.col("failed_rows").alias("violating_rows"),
        (F.col("failed_rows") == 0).alias("passed"),
    )


def enforce(counts: DataFrame, name_col: str = "constraint_name", passed_col: str = "passed") -> None:
    """Raise :class:`ConstraintViolation` naming every failed constraint (the counts table is tiny)."""
    failed = [r[name_col] for r in counts.filter(~F.col(passed_col)).select(name_col).collect()]
    if failed:
        raise ConstraintViolation(failed)


def validation_status(df: DataFrame, critical: Sequence[str], at: Column) -> DataFrame:
    """One log row: the time, rows with a NULL in any critical column, and 'Success' or 'Validation failed'."""
    bad = F.lit(False)
    for c in critical:
        bad = bad | F.col(c).isNull()
    one = df.agg(F.count_if(bad).alias("error_rows"))
    return one.select(
        at.alias("logged_at"),
        "error_rows",
        F.when(F.col("error_rows") == 0, F.lit("Success")).otherwise(F.lit("Validation failed")).alias("status"),
    )
