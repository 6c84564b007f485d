"""Column expressions for document text, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def text_hash(column: str = "text") -> Column:
    """Return a 128-bit hash of the text for use as a grouping or join key."""
    return unhex(substring(sha2(text_or_empty(column), 256), 1, 32))


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a non-null sort key for a document id that orders null ids last."""
    return F.struct(isnull(column).alias("is_null"), col(column).alias("doc_id"))


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, which is empty unless `count` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Aliasing it in an earlier projection is not enough: the optimizer may inline it into a lambda,
    where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row.

    Uses a generator expression, because filters on its output are not pushed down through it.
    """
    fields = inline(array(struct))
    passthrough_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, passthrough_columns), fields)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"
