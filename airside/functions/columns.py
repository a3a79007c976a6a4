"""Column helpers for conditions, null handling, labels and selecting the first or last value per group."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def known(*values: ColumnOrName) -> Column:
    """Return true where all values are non-null."""
    return reduce(and_, map(F.isnotnull, values))


def null_as_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def null_as_zero(value: ColumnOrName) -> Column:
    """Coalesce a null number to 0."""
    return F.coalesce(value, F.lit(0))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: null equals only null, including inside structs. Never returns null."""
    return ~F.equal_null(left, right)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, falling back to ``otherwise`` (a label or an expression)."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def nulls_last(value: ColumnOrName) -> Column:
    """Build a sort key that orders nulls last, for use inside structs, where nulls otherwise sort first."""
    return F.struct(F.isnull(value).alias("missing"), as_column(value).alias("value"))


def first_by(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate: return ``value`` from the group's first row by ``order_by``. Supports map-side aggregation."""
    return F.min_by(value, F.struct(*order_by))


def last_by(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate: return ``value`` from the group's last row by ``order_by``. Supports map-side aggregation."""
    return F.max_by(value, F.struct(*order_by))
