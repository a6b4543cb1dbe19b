"""Filters, casts and projections. All are shuffle-free and work on streaming DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from trackmill.functions.dates import is_date_shaped
from trackmill.functions.numbers import (
    is_digits,
    is_finite,
    fail_if_unparsed,
    parse_number,
)


def filter_date_shape(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is formatted as `YYYY`, `YYYY-MM` or `YYYY-MM-DD`."""
    return df.filter(is_date_shaped(col(column)))


def filter_digits(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` contains only digits: no sign, decimal point, space or null."""
    return df.filter(is_digits(col(column)))


def filter_min_year(df: DataFrame, column: str, min_year: int) -> DataFrame:
    """Keep rows from `min_year` onwards; `column` is a numeric year or a year-first date string.

    Strings are compared without parsing, so the predicate can be pushed down to Parquet statistics.
    """
    is_string = dict(df.dtypes)[column] == "string"
    return df.filter(col(column) >= (f"{min_year:04d}" if is_string else min_year))


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to numbers; `column_types` maps each to one of `NUMBER_KINDS`.

    An unparseable value becomes null, or fails the job if `strict` is set.
    """
    casts = {}
    for name, number_type in column_types.items():
        raw = col(name)
        parsed = parse_number(raw, number_type)
        casts[name] = (
            fail_if_unparsed(parsed, raw, f"unreadable {name}") if strict else parsed
        )
    return derive_columns(df, casts)


def derive_columns(df: DataFrame, expressions: Mapping[str, Column | str]) -> DataFrame:
    """Add computed columns, replacing any with the same name. Strings are parsed as SQL."""
    return df.withColumns(
        {
            name: expr(expression) if isinstance(expression, str) else expression
            for name, expression in expressions.items()
        }
    )


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns (default: all) except those in `drop`. Raise on unknown names."""
    unknown = sorted({*(keep or ()), *drop} - set(df.columns))
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    return (df if keep is None else df.select(*keep)).drop(*drop)


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame, e.g. of model coefficients, from literals with no Python worker."""
    literals = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(literals.cast(f"array<struct<{schema}>>"))


def union_labelled(label_col: str, **frames: DataFrame) -> DataFrame:
    """Union `frames` by column name, prepending `label_col` with the name of each row's source."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def derive_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, but Spark cannot do this
    through a generator.
    """
    fields = [expression.alias(name) for name, expression in expressions.items()]
    return df.select("*", inline(array(struct(*fields))))


def stack_rows(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator with one row per `rows` entry: its key as `label_col`, then its values."""
    structs = [
        struct(
            lit(key).alias(label_col),
            *(value.alias(name) for name, value in values.items()),
        )
        for key, values in rows.items()
    ]
    return inline(array(*structs))


def unpivot_finite_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot finite values into rows of `keys`, the column name as `label_col`, and `value`."""
    values = stack_rows(
        label_col, {name: {"value": col(name).cast("double")} for name in columns}
    )
    return df.select(*keys, values).filter(is_finite(col("value")))
