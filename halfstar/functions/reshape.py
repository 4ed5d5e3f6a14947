"""Generator expressions that reshape rows so related metrics can be computed in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_variants(
    label_col: str, variants: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Explode into one row per variant, with the variant's key in `label_col` followed by its columns."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *[value.alias(name) for name, value in columns.items()]
        )
        for key, columns in variants.items()
    ]
    return F.inline(F.array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Wrap the given columns in a single-row generator so they are evaluated only once.

    Spark inlines a projected expression into every downstream filter on it, which multiplies the cost of parsing
    text. A generator acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )


def add_placeholder_rows(df: DataFrame, labels: Column) -> DataFrame:
    """Add a row for each of `labels`, null in all other columns, so that empty groups still appear in the output."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(labels)
    return df.unionByName(placeholders, allowMissingColumns=True)


def explode_entities() -> Column:
    """Explode each row into two (entity, entity_id) rows, one for its user and one for its item."""
    return explode_variants(
        "entity",
        {
            "user": {"entity_id": F.col("user_id")},
            "item": {"entity_id": F.col("item_id")},
        },
    )
