"""Small helpers for building column expressions."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up a key in a small literal map, returning null if the key is missing."""
    map_expr = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_expr, key)


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across array functions, so it would otherwise
    reparse a line for every reference.
    """
    return F.transform(F.array(expr), lambda value: body(value))[0]


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    The optimizer inlines a projected expression into each filter it pushes down, but it cannot
    push a filter on a generator's output below that generator.
    """
    return F.explode_outer(F.array(expr))
