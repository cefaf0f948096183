"""Declarative table rules: not-null, uniqueness, length and type-range checks.

Each rule is evaluated per row into an array column of broken ``(column_name, rule)`` pairs,
so one pass yields the loaded rows, the rejected rows and the per-rule counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from racemart.functions.numbers import fits_decimal, fits_int

BROKEN = "_broken"
BROKEN_TYPE = ArrayType(StructType([StructField("column_name", StringType()), StructField("rule", StringType())]))


@dataclass(frozen=True)
class TableSpec:
    """Declared columns (name, Spark type) and rules of a warehouse table."""

    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    key: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]


def _fits(c: Column, type_name: str) -> Column | None:
    t = type_name.lower()
    if t in ("smallint", "int", "bigint"):
        return fits_int(c, t)
    if t.startswith("decimal("):
        p, s = [int(x) for x in t[len("decimal("):-1].split(",")]
        return fits_decimal(c, p, s)
    return None


def _rule(column: str, rule: str, broken: Column) -> Column:
    return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def row_rules(spec: TableSpec, candidates: DataFrame) -> list[Column]:
    """One nullable struct per row-level rule, non-NULL when the row breaks it."""
    out = []
    present = set(candidates.columns)
    for c in spec.not_null:
        out.append(_rule(c, "not_null", F.col(c).isNull()))
    for c, n in spec.max_length.items():
        out.append(_rule(c, "max_length", F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))))
    for c, t in spec.columns:
        if c not in present:
            continue
        fits = _fits(F.col(c), t)
        if fits is not None:
            out.append(_rule(c, "range", ~fits))
    return out


def check_rows(
    spec: TableSpec,
    candidates: DataFrame,
    order_col: str | None = None,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the ``_broken`` array to candidate rows.

    Uniqueness keeps the first row of a value in ``order_col`` order: the first ordinal of each
    value is found by a grouped ``min`` (partial aggregation shrinks a hot value before the
    shuffle) and joined back. Values already present in ``existing_keys`` (one column named
    like the unique column) break uniqueness on every row, as when appending to a loaded table.
    """
    df = candidates
    checks = row_rules(spec, candidates)
    for u in spec.unique:
        first_col = f"_first_{u}"
        if order_col is not None:
            first = df.where(F.col(u).isNotNull()).groupBy(u).agg(F.min(order_col).alias(first_col))
            df = df.join(first, u, "left")
            dup = F.col(order_col) != F.col(first_col)
        else:
            dup = F.lit(False)
        if existing_keys is not None:
            seen = existing_keys.select(F.col(u), F.lit(True).alias(f"_seen_{u}")).distinct()
            df = df.join(seen, u, "left")
            dup = dup | F.coalesce(F.col(f"_seen_{u}"), F.lit(False))
        df = df.withColumn(f"_dup_{u}", F.coalesce(dup, F.lit(False)))
        checks.append(_rule(u, "unique", F.col(f"_dup_{u}")))
    if not checks:
        broken = F.array().cast(BROKEN_TYPE)
    else:
        broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    out = df.withColumn(BROKEN, broken)
    drop = [c for c in out.columns if c.startswith(("_first_", "_seen_", "_dup_"))]
    return out.drop(*drop)


def loaded_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.size(BROKEN) == 0).drop(BROKEN)


def rejected_rows(checked: DataFrame, table_name: str, source_cols: list[str] | None = None) -> DataFrame:
    """One row per broken rule of each rejected row, with the source row as JSON."""
    cols = source_cols or [c for c in checked.columns if c != BROKEN and not c.startswith("_")]
    return checked.where(F.size(BROKEN) > 0).select(
        F.lit(table_name).alias("table_name"),
        F.explode(BROKEN).alias("b"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("source_row"),
    ).select("table_name", "b.column_name", "b.rule", "source_row")


def rule_counts(checked: DataFrame, table_name: str) -> DataFrame:
    """Rows breaking each (column, rule), only for rules broken at least once."""
    return (
        checked.select(F.explode(BROKEN).alias("b"))
        .groupBy(F.col("b.column_name").alias("column_name"), F.col("b.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "rule", "n")
    )


def cast_to_spec(spec: TableSpec, df: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Project to the declared columns and types (after the range checks have passed)."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns], *extra)
