"""Measures used to evaluate data quality checks, and the Spark jobs that compute them.

Checks only declare the measures they need. Measures on the same table are computed together, so
an audit scans each table only a few times regardless of the number of checks.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, grouping_id

from tillhouse.functions.labels import flag
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.repeats import (
    should_prefilter_duplicates,
    find_duplicate_candidates,
)
from tillhouse.runtime import run_concurrently


@dataclass(frozen=True)
class ColumnAggregate:
    """The ``sum``, ``min`` or ``max`` of a SQL expression over all rows; 0 for an empty table."""

    table: str
    value: str
    combine: str = "sum"


@dataclass(frozen=True)
class KeyCount:
    """The number of distinct keys with at least ``min_rows`` rows. Null keys compare as equal."""

    table: str
    columns: tuple[str, ...]
    min_rows: int


@dataclass(frozen=True)
class OrphanCount:
    """The number of rows whose foreign key is fully non-null and missing from the parent table."""

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


Measure = ColumnAggregate | KeyCount | OrphanCount
Number = int | Decimal
_ROW_COUNT_COLUMN = "figure_rows"


def row_count(table: str) -> ColumnAggregate:
    return ColumnAggregate(table, "1")


def count_rows_where(table: str, condition: str) -> ColumnAggregate:
    return ColumnAggregate(table, f"IF({condition}, 1, 0)")


def _merge_partial_aggregates(
    agg_funcs: Mapping[str, str], condition: str = "true"
) -> list[Column]:
    return [
        expr(f"{func}(IF({condition}, {name}, NULL)) AS {name}")
        for name, func in agg_funcs.items()
    ]


def _aggregate_with_orphan_counts(
    tables: Mapping[str, DataFrame],
    df: DataFrame,
    agg_funcs: Mapping[str, str],
    foreign_keys: Mapping[str, OrphanCount],
) -> DataFrame:
    """Return one row with the ``agg_funcs`` aggregates and the orphan count of each foreign key.

    Rows are pre-aggregated by each foreign key, so only distinct values are joined to the
    parent tables and a hot key is reduced to a single row.
    """
    columns = sorted({column for fk in foreign_keys.values() for column in fk.columns})

    def get_grouping_id(fk: OrphanCount) -> int:
        return int(
            "".join("0" if column in fk.columns else "1" for column in columns), 2
        )

    grouping_sets = {
        get_grouping_id(fk): list(fk.columns) for fk in foreign_keys.values()
    }
    grouped = df.groupingSets(list(grouping_sets.values()), *columns).agg(
        grouping_id().alias("set_id"), *_merge_partial_aggregates(agg_funcs)
    )
    orphan_aggs = []
    for name, fk in foreign_keys.items():
        parent_aliases = [f"{name}_{column}" for column in fk.columns]
        parent_keys = (
            tables[fk.parent]
            .select(*fk.parent_columns)
            .distinct()
            .toDF(*parent_aliases)
        )
        join_conditions = [
            col(child) == col(parent)
            for child, parent in zip(fk.columns, parent_aliases)
        ]
        grouped = grouped.join(
            prepare_for_skew_join(parent_keys), join_conditions, "left"
        )
        key_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in fk.columns)
        is_orphan = f"set_id = {get_grouping_id(fk)} AND {key_not_null} AND `{parent_aliases[0]}` IS NULL"
        orphan_aggs.append(
            expr(f"sum(IF({is_orphan}, {_ROW_COUNT_COLUMN}, 0)) AS {name}")
        )
    # Each grouping set covers every row, so read the other aggregates from one set only.
    return grouped.agg(
        *_merge_partial_aggregates(agg_funcs, f"set_id = {min(grouping_sets)}"),
        *orphan_aggs,
    )


def _one_pass(
    tables: Mapping[str, DataFrame],
    table: str,
    key: KeyCount | None,
    others: Sequence[Measure],
) -> dict[Measure, Number]:
    """Compute a key count, column aggregates and orphan counts in a single table scan.

    If ``key`` is given, the foreign key columns in ``others`` must be a subset of its columns.
    """
    measures = [*others, key] if key else others
    aliases = {measure: f"figure_{index}" for index, measure in enumerate(measures)}
    aliases[row_count(table)] = _ROW_COUNT_COLUMN
    aggregates = {
        name: measure
        for measure, name in aliases.items()
        if isinstance(measure, ColumnAggregate)
    }
    foreign_keys = {
        name: measure
        for measure, name in aliases.items()
        if isinstance(measure, OrphanCount)
    }

    df = tables[table].withColumns(
        {name: expr(measure.value) for name, measure in aggregates.items()}
    )
    agg_funcs = {name: measure.combine for name, measure in aggregates.items()}
    if key:
        df = df.groupBy(*key.columns).agg(*_merge_partial_aggregates(agg_funcs))
        df = df.withColumn(aliases[key], flag(col(_ROW_COUNT_COLUMN) >= key.min_rows))
        agg_funcs[aliases[key]] = "sum"
    result = (
        _aggregate_with_orphan_counts(tables, df, agg_funcs, foreign_keys)
        if foreign_keys
        else df.agg(*_merge_partial_aggregates(agg_funcs))
    )
    (row,) = result.collect()
    return {measure: row[name] or 0 for measure, name in aliases.items()}


def _measure_table(
    tables: Mapping[str, DataFrame],
    table: str,
    measures: Sequence[Measure],
    is_rereadable: bool,
) -> dict[Measure, Number]:
    """Compute a table's measures in one pass per key, narrowest first, plus one for the rest."""
    values: dict[Measure, Number] = {}
    keys = [measure for measure in measures if isinstance(measure, KeyCount)]
    unique_keys: list[set[str]] = []
    for key in sorted(keys, key=lambda key: len(key.columns)):
        columns = set(key.columns)
        # A superset of a unique key is also unique, so skip the extra shuffle.
        if key.min_rows > 1 and any(
            unique_key <= columns for unique_key in unique_keys
        ):
            values[key] = 0
            continue
        if (
            key.min_rows > 1
            and is_rereadable
            and should_prefilter_duplicates(tables[table])
        ):
            candidates = find_duplicate_candidates(tables[table], key.columns)
            values[key] = _one_pass({table: candidates}, table, key, [])[key]
        else:
            pending = [
                measure
                for measure in measures
                if measure not in values and measure not in keys
            ]
            compatible = [
                m
                for m in pending
                if isinstance(m, ColumnAggregate) or columns.issuperset(m.columns)
            ]
            values |= _one_pass(tables, table, key, compatible)
        if key.min_rows == 2 and values[key] == 0:
            unique_keys.append(columns)
    if pending := [measure for measure in measures if measure not in values]:
        values |= _one_pass(tables, table, None, pending)
    return values


def compute_measures(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    measures: Iterable[Measure],
    rereadable: Collection[str] = (),
) -> dict[Measure, Number]:
    """Compute the measures, running the jobs for different tables concurrently.

    ``rereadable`` lists the tables that are cheaper to rescan than to shuffle by key.
    """
    measures_by_table = defaultdict(list)
    for measure in dict.fromkeys(measures):
        measures_by_table[measure.table].append(measure)
    jobs = [
        (table, table_measures, table in rereadable)
        for table, table_measures in measures_by_table.items()
    ]
    results = run_concurrently(spark, lambda job: _measure_table(tables, *job), jobs)
    return {measure: value for values in results for measure, value in values.items()}
