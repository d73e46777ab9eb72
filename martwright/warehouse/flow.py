"""Refresh derived tables in dependency order, applying each table's data quality rules."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from martwright.operators.quality import (
    DataQualityError,
    QualityRule,
    get_accepted_rows,
    is_rejected,
)
from martwright.sources.literals import create_literal_df
from martwright.warehouse.spec import TableSpec
from martwright.warehouse.tables import Warehouse

RULE_OUTCOMES = TableSpec(
    name="rule_outcomes",
    grain="one rule of one table in one run",
    columns="""run_id string NOT NULL, table_name string NOT NULL, rule string NOT NULL, action string NOT NULL,
        rows_checked bigint NOT NULL, rows_failed bigint NOT NULL, rows_written bigint NOT NULL""",
    key=("run_id", "table_name", "rule"),
)


@dataclass(frozen=True)
class DerivedTable:
    """A table built from sources or other derived tables, which are passed to ``build`` in ``inputs`` order."""

    spec: TableSpec
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    rules: Sequence[QualityRule] = ()


def refresh_tables(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    tables: Sequence[DerivedTable],
) -> DataFrame:
    """Rebuild the tables in dependency order and return this run's rows from :data:`RULE_OUTCOMES`.

    Violating a ``fail`` rule raises :class:`DataQualityError`. The failing table and all remaining tables
    are left unchanged, but the metrics collected so far are still logged.
    """
    tables_by_name = {table.spec.name: table for table in tables}
    build_order = list(
        TopologicalSorter(
            {name: table.inputs for name, table in tables_by_name.items()}
        ).static_order()
    )
    if undeclared := set(build_order) - set(tables_by_name) - set(sources):
        raise ValueError(
            f"inputs that are neither a source nor a table: {sorted(undeclared)}"
        )

    run_id = uuid.uuid4().hex
    input_dfs, outcomes = dict(sources), []
    log = warehouse.table(RULE_OUTCOMES)
    try:
        for table in (
            tables_by_name[name] for name in build_order if name in tables_by_name
        ):
            df = table.build(*[input_dfs[name] for name in table.inputs])
            input_dfs[table.spec.name] = _publish(warehouse, table, df, outcomes.extend)
    finally:
        df = create_literal_df(
            warehouse.spark,
            [{"run_id": run_id, **outcome} for outcome in outcomes],
            log.spec.schema,
        )
        load = log.append(df, run_id)
    return log.read_load(load)


def _publish(
    warehouse: Warehouse,
    table: DerivedTable,
    df: DataFrame,
    report: Callable[[list[dict]], None],
) -> DataFrame:
    """Write accepted rows and count rule violations in one pass, then commit unless a ``fail`` rule was violated."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("checked"),
        count_if(~is_rejected(table.rules)).alias("kept"),
        *[count_if(rule.broken).alias(f"broke {rule.name}") for rule in table.rules],
    )

    def report_and_enforce(_written_df: DataFrame) -> None:
        metrics = observation.get
        violations = {rule: metrics[f"broke {rule.name}"] for rule in table.rules}
        fatal_violations = {
            rule.name: count
            for rule, count in violations.items()
            if count and rule.action == "fail"
        }
        common_fields = {
            "table_name": table.spec.name,
            "rows_checked": metrics["checked"],
            "rows_written": 0 if fatal_violations else metrics["kept"],
        }
        report(
            [
                {
                    **common_fields,
                    "rule": rule.name,
                    "action": rule.action,
                    "rows_failed": n,
                }
                for rule, n in violations.items()
            ]
        )
        if fatal_violations:
            raise DataQualityError(
                f"{table.spec.name} breaks rules that must hold: {fatal_violations}"
            )

    target_table = warehouse.table(table.spec)
    target_table.replace(
        get_accepted_rows(observed_df, table.rules), audit=report_and_enforce
    )
    return target_table.read()
