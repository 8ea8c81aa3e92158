"""Column expressions shared by the text operators.

Words are separated by the six ASCII white-space characters only; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def whole(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order."""
    spaced = whole(text)
    for c in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(spaced, " ", -1), "")


def as_row(df: DataFrame) -> Column:
    """All columns as one struct, so that columns added beside it clash with none of them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])
