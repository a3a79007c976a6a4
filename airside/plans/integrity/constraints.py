"""Checks for the constraints declared in ``airside.schema``. Each returns its violations, so empty means valid."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from airside.functions.columns import any_of, known
from airside.operators.keyed import flag_matches, union_all
from airside.plans.staff import read_position_lookup
from airside.schema import CORE_TABLES, FEED_TABLES, TABLES, Field, Table
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, read_tables


def _build_null_check(field: Field) -> Column | None:
    """Return a condition that is true when the field is required but null, or ``None`` if it is always nullable."""
    if field.required:
        return F.isnull(field.name)
    if field.required_for:
        return F.isnull(field.name) & F.col("kind").isin(*field.required_for)
    if field.required_with:
        return F.isnull(field.name) & any_of(map(known, field.required_with))
    return None


def _build_null_checks(table: Table) -> dict[str, Column]:
    """Map each required column to its not-null violation condition."""
    return {
        field.name: is_missing
        for field in table.fields
        if (is_missing := _build_null_check(field)) is not None
    }


def _build_enum_checks(table: Table) -> dict[str, Column]:
    """Map each enum column to a condition that is true when its value is not allowed."""
    return {
        field.name: ~F.col(field.name).isin(*field.allowed)
        for field in table.fields
        if field.allowed
    }


def _get_common_key_type(table_names: Iterable[str]) -> str:
    """Return ``long`` if every table has a single integral key column, otherwise ``string``."""
    tables = [TABLES[name] for name in table_names]
    has_integral_key = (
        len(t.key) == 1 and isinstance(t.struct[t.key[0]].dataType, IntegralType)
        for t in tables
    )
    return "long" if all(has_integral_key) else "string"


def _get_row_key(table: Table) -> Column:
    return F.struct(*table.key) if len(table.key) > 1 else F.col(table.key[0])


def _get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.array_compact(labels.cast("array<string>"))


def find_rule_violations(
    df: DataFrame, table_name: str, rules: Mapping[str, Column], key_type: str = "long"
) -> DataFrame:
    """Return each row once per rule it violates, adding the table name, rule name and row key, in a single scan."""
    return df.filter(any_of(rules.values())).select(
        F.lit(table_name).alias("table_name"),
        F.explode(_get_matching_labels(rules)).alias("constraint_name"),
        _get_row_key(TABLES[table_name]).cast(key_type).alias("row_key"),
        "*",
    )


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct not-null violations, one per row key and required column."""
    violations = union_all(
        find_rule_violations(
            df, name, _build_null_checks(TABLES[name]), _get_common_key_type(tables)
        ).drop(*df.columns)
        for name, df in tables.items()
    )
    return violations.distinct()


def check_enums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct enum violations by row key and column, with the disallowed non-null value as ``bad_value``."""

    def find_violations(table_name: str, df: DataFrame) -> DataFrame:
        rules = _build_enum_checks(TABLES[table_name])
        values = [
            F.when(F.col("constraint_name") == column, F.col(column))
            for column in rules
        ]
        violations = find_rule_violations(
            df, table_name, rules, _get_common_key_type(tables)
        )
        return violations.withColumn(
            "bad_value", F.coalesce(*values, F.lit(None).cast("string"))
        ).drop(*df.columns)

    return union_all(
        find_violations(name, df) for name, df in tables.items()
    ).distinct()


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per duplicated value of a unique key, with the lowest row key and the row count.

    Redelivered feed rows count as duplicates. Rows with a null in any of the constraint's columns are ignored.
    """

    def find_violations(
        table_name: str, constraint: str, columns: tuple[str, ...]
    ) -> DataFrame:
        grouped = tables[table_name].filter(known(*columns)).groupBy(*columns)
        min_row_key = F.min(_get_row_key(TABLES[table_name])).cast(
            _get_common_key_type(tables)
        )
        return (
            grouped.agg(min_row_key.alias("row_key"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .select(
                F.lit(table_name).alias("table_name"),
                F.lit(constraint).alias("constraint_name"),
                "row_key",
                "copies",
            )
        )

    return union_all(
        find_violations(name, constraint, columns)
        for name in tables
        for constraint, columns in TABLES[name].unique_keys.items()
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct foreign key violations by row key and column, with the unmatched non-null ``missing_key``.

    ``tables`` must include every referenced table. Each table is scanned twice, however many foreign keys
    it has: one aggregation over all primary and foreign key values finds the missing keys, and one join
    finds the rows that reference them.
    """
    key_type = _get_common_key_type(tables)
    parents = {
        field.references for name in tables for field in TABLES[name].foreign_keys
    }

    def build_key_struct(parent: str, column: str, constraint: str | None) -> Column:
        value = F.col(column).cast(key_type)
        label = F.lit(constraint).cast("string")
        return F.struct(
            F.lit(parent).alias("parent"),
            value.alias("missing_key"),
            label.alias("constraint_name"),
        )

    def explode_keys(table: Table) -> DataFrame:
        primary_keys = (
            [build_key_struct(table.name, table.key[0], None)]
            if table.name in parents
            else []
        )
        foreign_keys = [
            build_key_struct(field.references, field.name, field.name)
            for field in table.foreign_keys
        ]
        source_columns = F.lit(table.name).alias("table_name"), _get_row_key(
            table
        ).cast(key_type).alias("row_key")
        return (
            tables[table.name]
            .select(*source_columns, F.inline(F.array(*primary_keys, *foreign_keys)))
            .filter(known("missing_key"))
        )

    table_names = sorted(
        parents | {name for name in tables if TABLES[name].foreign_keys}
    )
    all_keys = union_all(explode_keys(TABLES[name]) for name in table_names)
    key_status = all_keys.groupBy("parent", "missing_key").agg(
        F.bool_or(F.isnull("constraint_name")).alias("exists")
    )
    orphans = all_keys.join(
        materialize(key_status.filter(~F.col("exists"))), ["parent", "missing_key"]
    )
    return orphans.select(
        "table_name", "constraint_name", "row_key", "missing_key"
    ).distinct()


def with_constraint_violations(
    df: DataFrame, table_name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``faults`` array listing every declared constraint that the row violates.

    All rows with a duplicate key are flagged, since row order cannot determine which came first.
    ``parents`` holds the referenced tables, each of which must have unique keys.
    """
    table, flagged = TABLES[table_name], df
    checks = {
        f"missing_value:{column}": condition
        for column, condition in _build_null_checks(table).items()
    }
    checks |= {
        f"invalid_value:{column}": condition
        for column, condition in _build_enum_checks(table).items()
    }

    for field in table.foreign_keys:
        parent_keys = parents[field.references].select(
            F.col(TABLES[field.references].key[0]).alias("_sought")
        )
        # Salt null foreign keys to avoid skew. Accidental matches are harmless, since a null is never flagged here.
        join_key = F.coalesce(field.name, F.hash(*table.key).cast(field.data_type))
        flagged = flag_matches(
            flagged.withColumn("_sought", join_key),
            parent_keys,
            ["_sought"],
            f"_found_{field.name}",
        )
        checks[f"unknown_reference:{field.name}"] = known(field.name) & ~F.col(
            f"_found_{field.name}"
        )
    for constraint, columns in table.unique_keys.items():
        duplicate_keys = df.groupBy(*columns).count().filter(F.col("count") > 1)
        flagged = flag_matches(
            flagged, duplicate_keys, columns, f"_repeats_{constraint}"
        )
        checks[f"repeated_key:{constraint}"] = F.col(f"_repeats_{constraint}")
    return flagged.select(*df.columns, _get_matching_labels(checks).alias("faults"))


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that are missing a value required for loading."""
    return check_not_null(read_tables(spark, data_dir, *FEED_TABLES))


def run_check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states, statuses, positions and modes outside their allowed values."""
    enum_tables = [
        name
        for name in (*CORE_TABLES, *FEED_TABLES)
        if any(field.allowed for field in TABLES[name].fields)
    ]
    return check_enums(read_tables(spark, data_dir, *enum_tables))


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the core tables and the feeds."""
    return check_unique(read_tables(spark, data_dir, *CORE_TABLES, *FEED_TABLES))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the core tables and the feeds."""
    warehouse = Warehouse.existing(spark, data_dir)
    tables = warehouse.read_all(*CORE_TABLES, *FEED_TABLES)
    return check_foreign_keys(
        {**tables, "employee_position": read_position_lookup(warehouse)}
    )
