"""Data quality rule types, and a suite that enforces them and counts or samples violations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.errors import QualityError
from quoteloom.functions.choices import first_match
from quoteloom.operators.ordering import top_n_per_group
from quoteloom.session import bulk_shuffles
from quoteloom.sources.inputs import check_schema
from quoteloom.tables import Table

SAMPLES_PER_RULE = 5
DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class NotEmpty:
    """A table-level rule that reports one violation if the table is empty."""

    name: str


@dataclass(frozen=True)
class RowRule:
    """A rule violated by each row for which the SQL predicate ``broken`` is true."""

    name: str
    broken: str


@dataclass(frozen=True)
class Domain:
    """An accepted-values rule: ``column`` must exactly match one of ``codes`` in every row."""

    name: str
    column: str
    codes: Sequence[str]

    @property
    def broken(self) -> str:
        return f"({self.column} IN ({', '.join(map(repr, self.codes))})) IS NOT TRUE"


@dataclass(frozen=True)
class GroupRule:
    """A multi-row rule. ``offenders`` returns each failing group with its ``violations`` count."""

    name: str
    offenders: Callable[[DataFrame], DataFrame]


Rule = NotEmpty | RowRule | Domain | GroupRule


def unique_key(key: Sequence[str], among: str = "true") -> GroupRule:
    """Build a rule violated by every row that shares its key with another. Nulls compare equal."""

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        counts = df.filter(among).groupBy(*key).agg(F.count("*").alias("violations"))
        return counts.filter("violations > 1")

    return GroupRule(DUPLICATE_KEY, find_duplicate_keys)


@dataclass(frozen=True)
class Suite:
    """The ordered data quality rules for a table. The schema is always validated first.

    ``prepare`` is an optional transformation applied before the rules are evaluated.
    """

    table: Table
    rules: tuple[Rule, ...]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def without(self, name: str) -> Suite:
        """Return a copy without the named rule, for data on which it is checked elsewhere."""
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.name != name)
        )

    def observe(
        self, df: DataFrame, observation: Observation, among: str = "true"
    ) -> DataFrame:
        """Return the prepared DataFrame, set to count row-level violations on its next action.

        Only rows matching the predicate ``among`` count. See ``unobserved`` for the other rules.
        """
        row_rules = self._of_kind(RowRule, Domain)
        metrics = [
            F.expr(f"count_if(({among}) AND ({r.broken})) AS {r.name}")
            for r in row_rules
        ]
        return self._checked(df).observe(observation, *metrics)

    def unobserved(self) -> Suite:
        """Return a suite of the table- and group-level rules, which ``observe`` does not cover."""
        return replace(self, rules=tuple(self._of_kind(NotEmpty, GroupRule)))

    def report(self, df: DataFrame, *, list_unexpected: bool = False) -> DataFrame:
        """Return one row per rule with its violation count. Row-level rules share a single pass.

        ``list_unexpected`` adds the distinct values that violate each domain rule.
        """
        first_failure = first_match(
            {rule.name: f"{rule.name} > 0" for rule in self.rules}
        )
        rule_structs = []
        for order, rule in enumerate(self.rules, start=1):
            fields = [
                f"'{rule.name}' AS rule",
                f"{order} AS rule_order",
                f"{rule.name} AS violations",
                f"first_failure <=> '{rule.name}' AS is_first_failure",
            ]
            if list_unexpected:
                codes_expr = (
                    f"{rule.name}_codes" if isinstance(rule, Domain) else "array()"
                )
                fields.append(
                    f"CAST({codes_expr} AS array<string>) AS unexpected_values"
                )
            rule_structs.append(f"struct({', '.join(fields)})")
        return (
            self._totals(self._checked(df), list_unexpected)
            .withColumn("first_failure", first_failure)
            .selectExpr(f"inline(array({', '.join(rule_structs)}))")
        )

    def enforce(self, df: DataFrame) -> None:
        """Raise ``QualityError`` for the first rule that fails."""
        with bulk_shuffles(df.sparkSession):
            totals = self._totals(self._checked(df)).first()
        for rule in self.rules:
            if totals[rule.name]:
                raise self.failure(df, rule.name, totals[rule.name])

    def failure(self, df: DataFrame, name: str, violations: int) -> QualityError:
        """Build the error for a rule known to have failed, with a sample of its violations."""
        rule = next(rule for rule in self.rules if rule.name == name)
        if isinstance(rule, NotEmpty):
            return QualityError(self.table.name, name, violations)
        if isinstance(rule, GroupRule):
            violations_df = rule.offenders(self._checked(df))
        else:
            violations_df = self._row_offenders(self._checked(df), [rule]).drop("rule")
        samples = violations_df.orderBy(violations_df.columns).take(SAMPLES_PER_RULE)
        return QualityError(
            self.table.name, name, violations, [row.asDict() for row in samples]
        )

    def samples(self, df: DataFrame, limit: int = SAMPLES_PER_RULE) -> DataFrame:
        """Return up to ``limit`` failing keys per rule, in key order, with ``violating_rows``."""
        df = self._checked(df)
        violations_df = _union_by_name(
            self._row_offenders(df, self._of_kind(RowRule, Domain)),
            *(
                rule.offenders(df).withColumn("rule", F.lit(rule.name))
                for rule in self._of_kind(GroupRule)
            ),
        )
        return top_n_per_group(
            violations_df, "sample_no", ["rule"], self.table.key, limit
        ).select(
            "rule",
            "sample_no",
            *self.table.key,
            F.col("violations").alias("violating_rows"),
        )

    def _of_kind(self, *rule_types: type) -> list:
        return [rule for rule in self.rules if isinstance(rule, rule_types)]

    def _checked(self, df: DataFrame) -> DataFrame:
        check_schema(df.schema, self.table)
        return self.prepare(df) if self.prepare else df

    def _totals(self, df: DataFrame, with_codes: bool = False) -> DataFrame:
        """Return a single row with one violation count column per rule."""
        counts = [
            f"bigint(count(*) = 0) AS {rule.name}" for rule in self._of_kind(NotEmpty)
        ]
        counts += [
            f"count_if({r.broken}) AS {r.name}" for r in self._of_kind(RowRule, Domain)
        ]
        totals = [
            f"coalesce(max({rule.name}), 0) AS {rule.name}" for rule in self.rules
        ]
        for rule in self._of_kind(Domain) if with_codes else ():
            codes_expr = f"collect_set({rule.column}) FILTER (WHERE {rule.broken})"
            counts.append(f"sort_array({codes_expr}) AS {rule.name}_codes")
            totals.append(f"max({rule.name}_codes) AS {rule.name}_codes")
        count_dfs = [df.selectExpr(*counts)] if counts else []
        count_dfs += [
            rule.offenders(df).selectExpr(f"sum(violations) AS {rule.name}")
            for rule in self._of_kind(GroupRule)
        ]
        return _union_by_name(*count_dfs).selectExpr(*totals)

    def _row_offenders(
        self, df: DataFrame, rules: Sequence[RowRule | Domain]
    ) -> DataFrame:
        failed_rules = ", ".join(
            f"if({rule.broken}, '{rule.name}', NULL)" for rule in rules
        )
        return (
            df.filter(" OR ".join(f"({rule.broken})" for rule in rules))
            .selectExpr(
                *self.table.key,
                f"explode(array_compact(array({failed_rules}))) AS rule",
            )
            .groupBy("rule", *self.table.key)
            .agg(F.count("*").alias("violations"))
        )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
