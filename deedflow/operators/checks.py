"""Declarative data quality checks that pass, warn or fail.

A suite maps table names to checks. All checks on a table that need no grouping share one scan.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from deedflow.functions.dates import seconds_between
from deedflow.operators.joins import drop_matching

PASS, WARN, FAIL = "pass", "warn", "fail"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for named checks that compute a table metric and map it to a status."""

    name: str
    on_breach: str = field(default=FAIL, kw_only=True)

    def subject(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return the input to :meth:`measure`: the table itself, unless it needs grouping first."""
        return df

    @abstractmethod
    def measure(self, df: DataFrame) -> Column:
        """Return the aggregate expression that computes the observed metric."""

    def status_of(self, observed: Column) -> Column:
        """Map the observed metric to a status. By default the metric is a violation count."""
        return when(observed > 0, self.on_breach).otherwise(PASS)


@dataclass(frozen=True)
class Rule(Check):
    """A SQL condition that must be true or null for every row. Violations report ``column``."""

    column: str
    condition: str

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""
        return ~expr(self.condition)

    def measure(self, df: DataFrame) -> Column:
        return count_if(self.broken())


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Counts the keys that occur more than once. Keys with a null in any column are skipped."""

    columns: Sequence[str]

    def subject(self, df: DataFrame, tables: Tables) -> DataFrame:
        key_counts = df.dropna(subset=list(self.columns)).groupBy(*self.columns).count()
        return key_counts.filter(col("count") > 1)

    def measure(self, df: DataFrame) -> Column:
        return count("*")

    def offenders(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return each duplicate key with its number of ``occurrences``."""
        return self.subject(df, tables).withColumnRenamed("count", "occurrences")


@dataclass(frozen=True)
class RelationshipCheck(Check):
    """Counts rows whose non-null foreign key is missing from that column of the parent table."""

    column: str
    parent: str

    def subject(self, df: DataFrame, tables: Tables) -> DataFrame:
        key_counts = df.dropna(subset=self.column).groupBy(self.column).count()
        return key_counts.join(
            tables[self.parent].select(self.column).distinct(), self.column, "anti"
        )

    def measure(self, df: DataFrame) -> Column:
        return coalesce(F.sum("count"), lit(0))

    def offenders(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return the orphaned rows, with the unmatched foreign key as ``bad_text``."""
        parent_keys = tables[self.parent].select(self.column).distinct()
        orphans = drop_matching(
            df.dropna(subset=self.column), parent_keys, [self.column]
        )
        return orphans.withColumn("bad_text", col(self.column).cast("string"))


@dataclass(frozen=True)
class RowCountCheck(Check):
    """Requires more than ``above`` rows that satisfy a SQL condition."""

    above: int
    where: str = "true"

    def measure(self, df: DataFrame) -> Column:
        return count_if(expr(self.where))

    def status_of(self, observed: Column) -> Column:
        return when(observed > self.above, PASS).otherwise(self.on_breach)


@dataclass(frozen=True)
class FreshnessCheck(Check):
    """Measures the age of the latest row in seconds. An empty table counts as a violation."""

    column: str
    as_of: datetime
    warn_after: timedelta
    breach_after: timedelta

    def measure(self, df: DataFrame) -> Column:
        return seconds_between(F.max(self.column), lit(self.as_of))

    def status_of(self, observed: Column) -> Column:
        return (
            when(observed <= self.warn_after.total_seconds(), PASS)
            .when(observed <= self.breach_after.total_seconds(), WARN)
            .otherwise(self.on_breach)
        )


@dataclass(frozen=True)
class SchemaCheck(Check):
    """Counts forbidden columns that exist and required ones that are missing or wrongly typed."""

    required: Mapping[str, str] = field(default_factory=dict)
    forbidden: Sequence[str] = ()

    def measure(self, df: DataFrame) -> Column:
        # Spark resolves column names case-insensitively.
        types = {name.lower(): sql_type for name, sql_type in df.dtypes}
        mismatched = [
            name
            for name, sql_type in self.required.items()
            if types.get(name.lower()) != sql_type
        ]
        forbidden_present = [name for name in self.forbidden if name.lower() in types]
        return lit(len(mismatched) + len(forbidden_present))


Suite = Mapping[str, Sequence[Check]]


def not_null(column: str, on_breach: str = FAIL) -> Rule:
    """Build the ``<column>_not_null`` rule."""
    return Rule(
        f"{column}_not_null", column, f"`{column}` IS NOT NULL", on_breach=on_breach
    )


def in_range(column: str, comparison: str, on_breach: str = FAIL) -> Rule:
    """Build the ``<column>_range`` rule from a comparison like ``> 0`` or ``BETWEEN 0 AND 100``."""
    return Rule(
        f"{column}_range", column, f"`{column}` {comparison}", on_breach=on_breach
    )


def unique(column: str, on_breach: str = FAIL) -> UniqueCheck:
    """Build the ``<column>_unique`` check."""
    return UniqueCheck(f"{column}_unique", [column], on_breach=on_breach)


def foreign_key(column: str, parent: str, on_breach: str = FAIL) -> RelationshipCheck:
    """Build the ``<column>_known`` referential integrity check."""
    return RelationshipCheck(f"{column}_known", column, parent, on_breach=on_breach)


def run_checks(tables: Tables, suite: Suite) -> DataFrame:
    """Return one row per check with its table, name, metric and status, even for empty tables."""
    reports = []
    for table_name, checks in suite.items():
        df = tables[table_name]
        shared_scan_checks = []
        for check in checks:
            check_input = check.subject(df, tables)
            if check_input is df:
                shared_scan_checks.append(check)
            else:
                reports.append(_evaluate_checks(table_name, check_input, [check]))
        if shared_scan_checks:
            reports.append(_evaluate_checks(table_name, df, shared_scan_checks))
    return reduce(DataFrame.unionByName, reports)


def find_rule_violations(
    df: DataFrame, rules: Sequence[Rule], value_type: str = "string"
) -> DataFrame:
    """Return each row once per rule it violates, with ``rule_name`` and ``bad_value`` prepended."""
    rule_results = [
        struct(
            when(rule.broken(), rule.name).alias("rule_name"),
            col(rule.column).cast(value_type).alias("bad_value"),
        )
        for rule in rules
    ]
    failing_rows = df.filter(reduce(operator.or_, [rule.broken() for rule in rules]))
    return failing_rows.select(inline(array(*rule_results)), "*").dropna(
        subset="rule_name"
    )


def find_failing_rows(
    tables: Tables,
    suite: Suite,
    row_keys: Mapping[str, Column],
    context_columns: Sequence[str],
) -> DataFrame:
    """Return one row per violation of a suite's rules, uniqueness checks and relationship checks.

    Each row has ``table_name``, ``check_name``, ``status``, a ``row_key`` from ``row_keys``, and the
    ``context_columns`` where available. ``bad_number`` holds the value that violates a rule,
    ``bad_text`` an unmatched foreign key, and ``occurrences`` the count of a duplicate key. All
    rules on a table share one scan.
    """
    optional_types = {
        **dict.fromkeys(context_columns, "string"),
        "bad_number": "double",
        "bad_text": "string",
    }
    defaults = {
        name: lit(None).cast(sql_type) for name, sql_type in optional_types.items()
    }
    defaults["occurrences"] = lit(1).cast("bigint")

    def build_report(
        table_name: str, violations: DataFrame, check_name: Column, status: Column
    ) -> DataFrame:
        return violations.select(
            lit(table_name).alias("table_name"),
            check_name.alias("check_name"),
            status.alias("status"),
            row_keys[table_name].alias("row_key"),
            *[
                c if c in violations.columns else default.alias(c)
                for c, default in defaults.items()
            ],
        )

    reports = []
    for table_name, checks in suite.items():
        df = tables[table_name]
        if rules := [check for check in checks if isinstance(check, Rule)]:
            bad_number = col("bad_value").try_cast("double")
            violations = find_rule_violations(df, rules).withColumn(
                "bad_number", bad_number
            )
            is_warning = col("rule_name").isin(
                [r.name for r in rules if r.on_breach == WARN]
            )
            status = when(is_warning, WARN).otherwise(FAIL)
            reports.append(
                build_report(table_name, violations, col("rule_name"), status)
            )
        reports += [
            build_report(
                table_name, c.offenders(df, tables), lit(c.name), lit(c.on_breach)
            )
            for c in checks
            if isinstance(c, UniqueCheck | RelationshipCheck)
        ]
    return reduce(DataFrame.unionByName, reports)


def get_checked_columns(
    checks: Sequence[Rule | UniqueCheck | RelationshipCheck],
) -> list[str]:
    """Return the sorted, distinct names of the columns that the checks cover."""
    column_lists = [
        check.columns if isinstance(check, UniqueCheck) else [check.column]
        for check in checks
    ]
    return sorted({column for columns in column_lists for column in columns})


@dataclass(frozen=True)
class Verdict:
    """A materialized report and its overall status, unaffected by later writes to the tables."""

    report: DataFrame
    status: str

    @classmethod
    def of(cls, report: DataFrame) -> "Verdict":
        """Evaluate a :func:`run_checks` report. With one row per check, it is safe to collect."""
        results = report.toArrow()
        statuses = results["status"].to_pylist()
        worst_status = max(statuses, key=(PASS, WARN, FAIL).index, default=PASS)
        return cls(report.sparkSession.createDataFrame(results), worst_status)

    @property
    def blocked(self) -> bool:
        """Whether downstream steps are blocked. Failures block them; warnings do not."""
        return self.status == FAIL


def _evaluate_checks(
    table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    metrics = array(*[check.measure(df).cast("bigint") for check in checks])
    check_results = []
    for index, check in enumerate(checks):
        observed = col("figures")[index]
        check_results.append(
            struct(
                lit(check.name).alias("check_name"),
                observed.alias("observed"),
                check.status_of(observed).alias("status"),
            )
        )
    aggregated = df.agg(metrics.alias("figures"))
    return aggregated.select(
        lit(table_name).alias("table_name"), inline(array(*check_results))
    )
