"""Collision-free names for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df`` or ``other_dfs``."""
    existing_names = {
        column.lower() for input_df in (df, *other_dfs) for column in input_df.columns
    }
    while (name := f"_{name}").lower() in existing_names:
        pass
    return name
