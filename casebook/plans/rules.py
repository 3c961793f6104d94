"""Rule-driven validation runs.

Rules are configuration (a few hundred rows at most), so they are read to
the driver. What they count is gathered per table and measured in one scan of
that table; grading then works on those few counts. If the scan fails, because a
rule names a bad column, filter or cast, the table's rules are measured one by one
and only the rule to blame gets an ERROR result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans import validation as V
from casebook.plans.rule_counts import Count, TableCounts, count_table

ROW_COUNT = "ROW_COUNT"
COLUMN_COUNT = "COLUMN_COUNT"
TABLE_COMPARE = "TABLE_COMPARE"
ROW_COUNT_GROUPED = "ROW_COUNT_GROUPED"
ROW_COUNT_DT_LOAD = "ROW_COUNT_DT_LOAD"
DISTINCT_COUNT = "DISTINCT_COUNT"
DATA_VALIDATION = "DATA_VALIDATION"

#: Column holding the processing time of a load, per table (default below).
LOAD_PROCESS_COLUMN = "dt_load_process"


#: What a rule's own mistakes (a bad column, filter or cast) raise while planning or running.
RULE_FAILURES = (PySparkException, Py4JJavaError)


@dataclass
class Rule:
    config_id: int
    owner: str | None
    table_name: str
    validation_type: str
    active: bool
    email: str | None
    threshold: float | None = None
    priority: str | None = None
    group_by: list[str] = field(default_factory=list)
    compare_to_table: str | None = None
    range_start: int | None = None
    range_end: int | None = None
    distinct_column: str | None = None
    distinct_condition: str | None = None
    compare_where: str | None = None
    compare_group_by: list[str] = field(default_factory=list)
    query: str | None = None


def _clean(s):
    if s is None:
        return None
    s = str(s).strip()
    return s or None


def _split(s) -> list[str]:
    s = _clean(s)
    return [p.strip() for p in s.split(",") if p.strip()] if s else []


def _num(x):
    if x is None:
        return None
    try:
        if x != x:  # NaN
            return None
    except TypeError:
        return None
    return x


def load_rules(rules: DataFrame) -> list[Rule]:
    """Normalise the rule table: trimmed names and mails, Y/N flags, NaN as NULL."""
    out = []
    for r in rules.collect():
        d = r.asDict()
        thr = _num(d.get("threshold_pct"))
        rs, re_ = _num(d.get("time_load_range_start")), _num(d.get("time_load_range_end"))
        out.append(Rule(
            config_id=int(d["config_id"]),
            owner=_clean(d.get("owner")),
            table_name=(_clean(d.get("table_name")) or "").lower(),
            validation_type=(_clean(d.get("validation_type")) or "").upper(),
            active=(_clean(d.get("is_active")) or "").upper() == "Y",
            email=(_clean(d.get("email_address")) or "").replace(" ", "").lower() or None,
            threshold=None if thr is None else float(thr),
            priority=(_clean(d.get("priority")) or None),
            group_by=_split(d.get("group_by_columns")),
            compare_to_table=(_clean(d.get("compare_to_table")) or "").lower() or None,
            range_start=None if rs is None else int(rs),
            range_end=None if re_ is None else int(re_),
            distinct_column=_clean(d.get("distinct_count_column")),
            distinct_condition=_clean(d.get("distinct_count_condition")),
            compare_where=_clean(d.get("compare_where_clause")),
            compare_group_by=_split(d.get("compare_group_by")),
            query=_clean(d.get("data_validation_query")),
        ))
    return sorted(out, key=lambda r: r.config_id)


def resolve_range(rule: Rule, current: int, loads: tuple[int, int] | None,
                  lookback: int = 2, current_only: bool = False) -> tuple[int, int]:
    """Argument, else the rule's range, else ``current - lookback .. current``.

    Resolved per table and rule, so one table's narrowed range never leaks
    into the next.
    """
    if loads is not None:
        return loads
    if rule.range_start is not None and rule.range_end is not None:
        return rule.range_start, rule.range_end
    if current_only:
        return current, current
    return current - lookback, current


def _has_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    names = {c.lower() for c in df.columns}
    return [c for c in cols if c.lower() not in names]


@dataclass
class _Check:
    """What a rule counts in each table, and how its results come from the counts."""

    rule: Rule
    needs: list[tuple[str, Count]]
    loads: tuple[int, int]
    results: Callable[[list[TableCounts]], DataFrame]


class RuleError(Exception):
    """A rule that cannot run as configured."""


def _check(spark: SparkSession, rule: Rule, tables: Mapping[str, DataFrame], current: int,
           loads: tuple[int, int] | None, lookback: int, current_only_prefixes: Sequence[str]) -> _Check:
    df = tables.get(rule.table_name)
    if df is None:
        raise RuleError(f"table {rule.table_name} does not exist")
    # A table without a load stamp is validated as the current load's snapshot.
    current_only = rule.table_name.startswith(tuple(current_only_prefixes)) or V.LOAD not in df.columns
    lo, hi = resolve_range(rule, current, loads, lookback, current_only)
    thr, t = rule.threshold, rule.validation_type
    own = lambda count, grade: _Check(rule, [(rule.table_name, count)], (lo, hi), lambda found: grade(found[0].of(count, lo, hi)))
    if t == ROW_COUNT:
        return own(Count(), lambda c: V.grade_load_counts(c, lo, hi, thr))
    if t == COLUMN_COUNT:
        return own(Count(columns=True), lambda c: V.grade_column_counts(c, lo, thr))
    if t == ROW_COUNT_GROUPED:
        missing = _has_columns(df, rule.group_by)
        if missing or not rule.group_by:
            raise RuleError(f"group columns not found: {', '.join(missing) or '(none)'}")
        names = [f"_g{i}" for i in range(len(rule.group_by))]
        return own(Count(tuple(rule.group_by)), lambda c: V.grade_group_counts(c, names, lo, hi, thr))
    if t == ROW_COUNT_DT_LOAD:
        processed = (rule.group_by or [LOAD_PROCESS_COLUMN])[0]
        if _has_columns(df, [processed]):
            raise RuleError(f"processing-date column not found: {processed}")
        # A day belongs to one load and has no counterpart in the next, so days are not graded.
        return own(Count((f"to_date({processed})",)), lambda c: c.withColumnRenamed("_g0", "group_by_value").withColumn("status", F.lit(V.PASS)))
    if t == DISTINCT_COUNT:
        expr = rule.distinct_condition or rule.distinct_column
        if not expr:
            raise RuleError("no distinct-count column configured")
        return own(Count(distinct=expr), lambda c: V.grade_load_counts(c, lo, hi, thr))
    if t == TABLE_COMPARE:
        other = tables.get(rule.compare_to_table or "")
        if other is None:
            raise RuleError(f"comparison table {rule.compare_to_table} is not readable")
        missing = _has_columns(df, rule.compare_group_by) + _has_columns(other, rule.compare_group_by)
        if missing:
            raise RuleError(f"comparison group columns not found: {', '.join(sorted(set(missing)))}")
        count = Count(tuple(rule.compare_group_by), where=rule.compare_where)
        names = [f"_g{i}" for i in range(len(rule.compare_group_by))]
        return _Check(rule, [(rule.table_name, count), (rule.compare_to_table, count)], (lo, hi), lambda found: V.match_counts(
            found[0].of(count, lo, hi), found[1].of(count, lo, hi, "compare_count"), names, lo, hi))
    if t == DATA_VALIDATION:
        if not rule.query:
            raise RuleError("no validation query configured")
        return _Check(rule, [], (lo, hi), lambda found: V.check_assertion(spark, rule.query, current))
    raise RuleError(f"unknown validation type {t}")


def _reason(exc: Exception) -> str:
    return (str(exc).splitlines() or [type(exc).__name__])[0][:300]


def _measure(tables: Mapping[str, DataFrame], checks: Sequence[_Check], current: int) -> dict[str, TableCounts]:
    """All counts of the checks, with one scan of each table they name."""
    needs: dict[str, list[tuple[Count, int, int]]] = {}
    for check in checks:
        for table, count in check.needs:
            needs.setdefault(table, []).append((count, *check.loads))
    stamped = lambda df: df if V.LOAD in df.columns else df.withColumn(V.LOAD, F.lit(current).cast("long"))
    return {table: count_table(stamped(tables[table]), counts) for table, counts in needs.items()}


def union_results(spark: SparkSession, planned: Sequence[tuple[Rule, DataFrame]]) -> DataFrame:
    """All rules' results in the shared schema; an empty table when there are no rules."""
    if not planned:
        return spark.createDataFrame([], V.RESULT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), [results for _, results in planned])


def plan_validation(spark: SparkSession, rules: DataFrame, tables: Mapping[str, DataFrame],
                    current: int, run_date: dt.datetime | None = None, only_table: str | None = None,
                    loads: tuple[int, int] | None = None, lookback: int = 2,
                    current_only_prefixes: Sequence[str] = ("hist_",)) -> list[tuple[Rule, DataFrame]]:
    """Each active rule (or one table's) with its results.

    ``tables`` maps lower-case table names to DataFrames. The tables are counted here, once each; the
    returned results read only the counts. A rule that cannot run has a single ERROR result.
    """
    run_date = run_date or dt.datetime.now().replace(microsecond=0)
    tables = {k.lower(): v for k, v in tables.items()}
    for name, frame in tables.items():  # for the rules' own queries
        frame.createOrReplaceTempView(name)
    selected = [r for r in load_rules(rules) if r.active]
    if only_table:
        selected = [r for r in selected if r.table_name == only_table.strip().lower()]

    checks: list[_Check] = []
    failed: dict[int, str] = {}
    for rule in selected:
        try:
            check = _check(spark, rule, tables, current, loads, lookback, current_only_prefixes)
            for table, count in check.needs:  # resolves names and types; nothing runs
                tables[table].selectExpr(*[e for e in (*count.keys, count.distinct, count.where) if e])
            checks.append(check)
        except RuleError as exc:
            failed[id(rule)] = str(exc)
        except RULE_FAILURES as exc:
            failed[id(rule)] = f"rule could not run: {_reason(exc)}"
    counted: dict[int, dict[str, TableCounts]] = {}
    # A comparison counts two tables, so checks that share any table are measured together.
    for together in _sharing_tables(checks):
        try:
            found = _measure(tables, together, current)
            counted |= {id(check.rule): found for check in together}
        except RULE_FAILURES:
            for check in together:
                try:
                    counted[id(check.rule)] = _measure(tables, [check], current)
                except RULE_FAILURES as exc:
                    failed[id(check.rule)] = f"rule could not run: {_reason(exc)}"

    out = []
    by_rule = {id(check.rule): check for check in checks}
    for rule in selected:
        if id(rule) in failed:
            results = V.error_result(spark, run_date, rule.owner, rule.table_name, rule.validation_type, rule.email, failed[id(rule)])
        else:
            check = by_rule[id(rule)]
            found = check.results([counted[id(rule)][table] for table, _ in check.needs])
            results = V.to_results(found, run_date, rule.owner, rule.table_name, rule.validation_type, rule.email,
                                   compare_table=rule.compare_to_table if rule.validation_type == TABLE_COMPARE else None, config_id=rule.config_id)
        out.append((rule, results))
    return out


def _sharing_tables(checks: Sequence[_Check]) -> list[list[_Check]]:
    """The checks in groups that have no table in common."""
    groups: list[tuple[set[str], list[_Check]]] = []
    for check in checks:
        names = {table for table, _ in check.needs}
        joined = [g for g in groups if g[0] & names]
        groups = [g for g in groups if not g[0] & names]
        groups.append((names.union(*(g[0] for g in joined)), [c for g in joined for c in g[1]] + [check]))
    return [own for _, own in groups]
