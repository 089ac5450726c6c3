"""Declarative data-quality rules.

A rule validates one column, which may be nested (``orgao_entidade.cnpj``). All row-level rules
are evaluated in a single aggregation; only uniqueness rules need a separate ``groupBy``. Except
for :func:`not_null`, rules ignore nulls. A rule passes if the fraction of checked values that are
valid is at least ``mostly``, or if there are no values to check.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tenderhouse.functions.numbers import null_to_zero, percent, read_number
from tenderhouse.operators.ranking import top_n_per_group
from tenderhouse.runtime.frames import empty_df, union
from tenderhouse.schemas import DOUBLE, LONG, TEXT, columns

RULE_RESULT_SCHEMA = columns(
    rule=TEXT,
    column_name=TEXT,
    row_count=LONG,
    null_count=LONG,
    violations=LONG,
    violation_pct=DOUBLE,
    success=BooleanType(),
)


@dataclass(frozen=True)
class Rule:
    """A column check. ``conforms`` is a per-value predicate, or ``None`` to check uniqueness."""

    name: str
    column: str
    conforms: Callable[[Column], Column] | None
    mostly: float = 1.0
    checks_nulls: bool = False

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        if self.conforms is None:
            raise ValueError(f"{self.name} cannot be decided from a single row")
        value = F.col(self.column)
        is_violation = ~self.conforms(value).eqNullSafe(True)
        return is_violation if self.checks_nulls else value.isNotNull() & is_violation


def exists(column: str, name: str = "exists") -> Rule:
    return Rule(name, column, lambda value: F.lit(True))


def not_null(column: str, mostly: float = 1.0, name: str = "not_null") -> Rule:
    return Rule(
        name, column, lambda value: value.isNotNull(), mostly, checks_nulls=True
    )


def unique(column: str, mostly: float = 1.0, name: str = "unique") -> Rule:
    """Build a uniqueness rule. Every occurrence of a duplicated value counts as a violation."""
    return Rule(name, column, None, mostly)


def between(
    column: str, low: float, high: float, mostly: float = 1.0, name: str = "between"
) -> Rule:
    """Build an inclusive range rule. Values that cannot be parsed as numbers are violations."""
    return Rule(
        name,
        column,
        lambda value: read_number(value.cast(TEXT)).between(low, high),
        mostly,
    )


def matches_regex(
    column: str, pattern: str, mostly: float = 1.0, name: str = "regex"
) -> Rule:
    return Rule(name, column, lambda value: value.rlike(pattern), mostly)


def in_set(
    column: str, allowed: Collection, mostly: float = 1.0, name: str = "in_set"
) -> Rule:
    return Rule(name, column, lambda value: value.isin(*allowed), mostly)


def _has_column(schema: StructType, path: str) -> bool:
    name, _, nested_path = path.partition(".")
    if name not in schema.names:
        return False
    field_type = schema[name].dataType
    return not nested_path or (
        isinstance(field_type, StructType) and _has_column(field_type, nested_path)
    )


def _result_struct(
    rule: Rule, row_count: Column, null_count: Column, violation_count: Column
) -> Column:
    checked_count = row_count if rule.checks_nulls else row_count - null_count
    # Use integer arithmetic so that a pass rate exactly at the threshold succeeds.
    threshold = Fraction(str(rule.mostly))
    valid_count = (checked_count - violation_count).cast("decimal(19,0)")
    success = (
        valid_count * threshold.denominator
        >= checked_count.cast("decimal(19,0)") * threshold.numerator
    )
    return F.struct(
        F.lit(rule.name),
        F.lit(rule.column),
        row_count,
        null_count,
        violation_count,
        percent(violation_count, checked_count),
        success,
    ).cast(RULE_RESULT_SCHEMA)


def _evaluate_row_rule(rule: Rule, schema: StructType) -> Column:
    row_count = F.count("*")
    if not _has_column(schema, rule.column):
        failed_result = _result_struct(rule, row_count, row_count, row_count)
        return failed_result.withField("success", F.lit(False)).cast(RULE_RESULT_SCHEMA)
    return _result_struct(
        rule, row_count, row_count - F.count(rule.column), F.count_if(rule.is_broken())
    )


def _check_unique(df: DataFrame, rule: Rule, by: Sequence[str]) -> DataFrame:
    value = F.col("_value")
    occurrences = F.col("count")
    result = _result_struct(
        rule,
        null_to_zero(F.sum(occurrences)),
        null_to_zero(F.sum(F.when(value.isNull(), occurrences))),
        null_to_zero(F.sum(F.when(value.isNotNull() & (occurrences > 1), occurrences))),
    )
    value_counts_df = df.groupBy(*by, F.col(rule.column).alias("_value")).count()
    return (
        value_counts_df.groupBy(*by).agg(result.alias("result")).select(*by, "result.*")
    )


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``rules`` and return one result row per rule, or per rule and ``by`` group.

    If a rule's column is missing, the rule fails with every row counted as a violation. No
    exception is raised.
    """
    uniqueness_rules = [
        r for r in rules if r.conforms is None and _has_column(df.schema, r.column)
    ]
    schema = StructType([*df.select(*by).schema, *RULE_RESULT_SCHEMA])
    result_dfs = [
        empty_df(df.sparkSession, schema),
        *[_check_unique(df, r, by) for r in uniqueness_rules],
    ]
    if row_rule_exprs := [
        _evaluate_row_rule(rule, df.schema)
        for rule in rules
        if rule not in uniqueness_rules
    ]:
        aggregated_df = df.groupBy(*by).agg(F.array(*row_rule_exprs).alias("results"))
        result_dfs.append(aggregated_df.select(*by, F.inline("results")))
    return union(result_dfs)


def verdict(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize the results of :func:`evaluate_rules`. An empty rule list counts as a success."""
    evaluated_count = F.count("*")
    passed_count = F.count_if("success")
    return results_df.groupBy(*by).agg(
        F.max("row_count").alias("row_count"),
        evaluated_count.cast("int").alias("rules_evaluated"),
        passed_count.cast("int").alias("rules_passed"),
        (evaluated_count - passed_count).cast("int").alias("rules_failed"),
        percent(passed_count, evaluated_count).alias("success_pct"),
        (passed_count == evaluated_count).alias("success"),
    )


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column with the names of the rules that each row violates."""
    # array_compact would be shorter, but Spark has no codegen for it or its child expressions.
    rule_names = [F.when(rule.is_broken(), rule.name).otherwise("") for rule in rules]
    return F.array_remove(F.array(*rule_names), "")


def top_violations(
    df: DataFrame, rules: Sequence[Rule], key_col: str, n: int = 20
) -> DataFrame:
    """Return each rule's ``n`` most frequent invalid values.

    Each value includes its minimum ``key_col`` for looking up a sample record.
    """
    rule_checks = F.array(
        *[
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.col(rule.column).cast(TEXT).alias("offending_value"),
                rule.is_broken().alias("is_broken"),
            )
            for rule in rules
        ]
    )
    first_key_col = f"first_{key_col}"
    violation_counts_df = (
        df.select(key_col, F.inline(rule_checks))
        .filter("is_broken")
        .groupBy("rule", "offending_value")
        .agg(F.count("*").alias("occurrences"), F.min(key_col).alias(first_key_col))
    )
    ranked_df = top_n_per_group(
        violation_counts_df, ["rule"], n, [F.desc("occurrences"), first_key_col], "rank"
    )
    return ranked_df.select(
        "rule", "rank", "offending_value", "occurrences", first_key_col
    )
