"""Helpers for selecting, renaming, reordering and flattening columns."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

LEVEL_SEPARATOR = "__"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def conform_to_schema(
    df: DataFrame, schema: StructType, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema``, dropping extra columns and filling missing ones with null.

    ``column_mapping`` maps target field names to source column names where they differ.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        source_name = (column_mapping or {}).get(field.name, field.name)
        column = (
            col(_quote_identifier(source_name))
            if source_name in source_types
            else lit(None)
        )
        matches_schema = (
            source_name == field.name
            and source_types.get(source_name) == field.dataType
        )
        return (
            column if matches_schema else column.cast(field.dataType).alias(field.name)
        )

    return df.select(*map(conform_column, schema))


def with_metadata(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` and attach its field metadata.

    Metadata attached this way is preserved in Parquet, whereas ``DataFrame.to`` loses it on write.
    """
    return df.select(
        *(
            col(field.name).alias(field.name, metadata=field.metadata)
            for field in schema
        )
    )


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, recording each row's table name in ``label_col``. Missing columns are null."""
    labelled_dfs = (df.withColumn(label_col, lit(name)) for name, df in tables.items())
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def flatten(df: DataFrame, drop_fields: Collection[str] = ("attributes",)) -> DataFrame:
    """Flatten structs into ``parent__child`` columns, excluding ``drop_fields`` at any depth."""

    def flatten_field(
        field: StructField, column: Column, path: str
    ) -> Iterator[Column]:
        if field.name in drop_fields:
            return
        if not isinstance(field.dataType, StructType):
            yield column.alias(path)
            return
        for child in field.dataType:
            yield from flatten_field(
                child, column[child.name], f"{path}{LEVEL_SEPARATOR}{child.name}"
            )

    cols_per_field = (
        flatten_field(field, col(_quote_identifier(field.name)), field.name)
        for field in df.schema
    )
    return df.select(*chain.from_iterable(cols_per_field))


def extract_child(df: DataFrame, child: str, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns and the ``child__*`` columns of a flattened table, stripping the prefix."""
    prefix = child + LEVEL_SEPARATOR
    child_cols = (
        col(name).alias(name.removeprefix(prefix))
        for name in df.columns
        if name.startswith(prefix)
    )
    return df.select(*keep, *child_cols)


def prefix_child_columns(df: DataFrame, child: str, keep: Sequence[str]) -> DataFrame:
    """Add the ``child__`` prefix to every column not in ``keep``. This is the inverse of ``extract_child``."""
    return df.toDF(
        *(
            name if name in keep else f"{child}{LEVEL_SEPARATOR}{name}"
            for name in df.columns
        )
    )


def move_columns_after(
    df: DataFrame, anchor_col: str, columns: Sequence[str]
) -> DataFrame:
    """Move ``columns``, in the order given, to just after ``anchor_col``."""
    other_cols = [name for name in df.columns if name not in columns]
    insert_at = other_cols.index(anchor_col) + 1
    return df.select(*other_cols[:insert_at], *columns, *other_cols[insert_at:])
