"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

A text consists of units, each a word with the white space before it; white space after the last
word is a unit of its own. Documents are cut between units. To find a cut, the text is laid out in
blocks of fixed size, whose counts of units and of code points are kept in a Fenwick tree. Walking
down the tree finds the block that holds the cut, and only that block is then looked at.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.text import WHITE_SPACE, as_row, let, whole
from pixelstats.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


class UnitIndex:
    """Units and code points of a UTF-8 text, counted by block in a Fenwick tree."""

    def __init__(self, data: bytes, block_bytes: int = BLOCK_BYTES):
        self.data = np.frombuffer(data, np.uint8)
        self.block_bytes = block_bytes
        counts = np.array([[np.count_nonzero(x) for x in self._block(b)]
                           for b in range(-(-len(data) // block_bytes))], np.int64).reshape(-1, 2)
        before = np.concatenate((np.zeros((1, 2), np.int64), counts.cumsum(axis=0)))
        self.n_units = int(before[-1, 0])
        node = np.arange(len(before))
        self.tree = (before - before[node - (node & -node)]).tolist()

    def _block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """For every byte of a block, whether it ends a unit and whether it begins a code point."""
        at = number * self.block_bytes
        end = min(at + self.block_bytes, len(self.data))
        block = self.data[at:end]
        space = _IS_SPACE[self.data[at:end + 1]]
        ends = np.empty(len(block), bool)
        np.logical_and(~space[:len(space) - 1], space[1:], out=ends[:len(space) - 1])
        if end == len(self.data):
            ends[-1] = True
        return ends, (block & 0xC0) != 0x80

    def code_points(self, units: int) -> int:
        """How many code points the first ``units`` units have."""
        if units == 0:
            return 0
        block, chars, step = 0, 0, 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] < units:
                block += step
                units -= self.tree[block][0]
                chars += self.tree[block][1]
            step >>= 1
        ends, starts = self._block(block)
        return chars + int(np.count_nonzero(starts[:np.flatnonzero(ends)[units - 1] + 1]))


def _draw(key: Column, seed: int, number: int) -> Column:
    """The given draw of a row, from 0 to 2**32 - 1, which depends on the seed and key only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(text, 256), 8 * number - 7, 8), 16, 10).cast("long")


def restored(output: Column, form: Column) -> Column:
    """The document that was turned into ``output``.

    Texts that hold a mark are never cut, so every mark of a cut text is one that was put there.
    """
    def joined(parts: Column) -> Column:
        first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
        return F.when(form == "psm", F.concat(first, middle, second)).otherwise(
            F.concat(second, middle, first))

    return F.when(form == "plain", output).otherwise(
        let(F.split(output, "<[PSM]>", -1), joined))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42,
                   cut_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Turn about ``cut_percent`` percent of the documents into fill-in-the-middle texts.

    The two cuts fall anywhere between units, at the start or at the end. A cut text begins with
    its suffix (form ``spm``) or, less often, with its prefix (``psm``), and ends with its middle.
    Empty texts and texts that contain one of the marks stay as they are (``plain``).

    Returns one row per input row: ``document`` (the row as a struct), ``n`` (units), ``form``,
    ``output``, ``prefix_chars`` and ``middle_chars`` (code points, null if plain). A null text
    counts as empty. Rows with equal keys, null included, get the same draws. The texts stay where
    they are: only the places of their cuts come back from Python.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n long, first long, second long")
    def cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        found = np.empty((len(texts), 3), np.int64)
        for i, (t, a, b) in enumerate(zip(texts, one, two)):
            index = UnitIndex(t.encode("utf-8", "surrogatepass"))
            n = index.n_units
            found[i] = n, *map(index.code_points, sorted((a % (n + 1), b % (n + 1))))
        return pd.DataFrame(found, columns=["n", "first", "second"])

    draws = [_draw(docs[key], seed, i) for i in (1, 2, 3, 4)]
    body = F.col("body")
    marked = body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE)
    rows = docs.select(
        as_row(docs).alias("document"), whole(docs[text]).alias("body"),
        *[d.alias(f"draw{i}") for i, d in enumerate(draws, 1)],
    ).withColumn("cut", cuts("body", "draw1", "draw2"))
    rows = rows.withColumn(
        "form",
        F.when((body == "") | marked | (F.col("draw3") % 100 >= cut_percent), "plain")
        .when(F.col("draw4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(body, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(body, second + 1, F.length(body)))
    middle = F.concat(F.lit(MIDDLE), F.substring(body, first + 1, second - first))
    cut = F.col("form") != "plain"
    return rows.select(
        "document", F.col("cut.n").alias("n"), "form",
        F.when(~cut, body).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"),
        F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"))
