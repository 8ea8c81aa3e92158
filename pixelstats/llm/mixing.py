"""Sample documents so that sources, languages and topics reach target shares of all tokens."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.text import as_row
from pixelstats.session import ship_package, stage

REST = ""
DIMENSIONS = ("source", "lang", "topic")


def vocabulary_topic(words: list[bytes], topics: int) -> int:
    """Which of ``topics`` fixed classes of the vocabulary most of a text's words belong to."""
    classes = np.fromiter(map(zlib.crc32, set(words)), np.uint32, -1) % topics
    return int(np.bincount(classes, minlength=topics).argmax())


def rake(mass: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], share: float,
         rounds: int = 200) -> np.ndarray:
    """Sampling probability of each cell, by iterative proportional fitting.

    ``mass`` holds the tokens of each cell, ``groups`` its group in each dimension and ``targets``
    the wanted share of each group. In turn, every dimension scales its groups to their targets of
    ``share`` of all tokens. Probabilities stop at 1; other cells make up for that where they can.
    """
    chance = np.full(len(mass), float(share))
    wanted = share * mass.sum()
    for _ in range(rounds):
        before = chance.copy()
        for group, target in zip(groups, targets):
            now = np.bincount(group, chance * mass, minlength=len(target))
            factor = np.divide(target * wanted, now, out=np.ones(len(target)), where=now > 0)
            chance = np.minimum(1.0, chance * factor[group])
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance


def _targets(names: list[str], mass: np.ndarray, wanted: Mapping[str, float] | None,
             temperature: float) -> np.ndarray:
    """Wanted shares by name, or else the shares found, evened out by ``temperature``."""
    if wanted:
        listed = np.array([wanted.get(n, 0.0) for n in names])
        free = np.array([n not in wanted for n in names])
        left = max(0.0, 1 - listed.sum())
        shares = listed + left * np.where(free, mass, 0) / max(mass[free].sum(), 1e-300)
    else:
        shares = (mass / max(mass.sum(), 1e-300)) ** temperature
    return shares / max(shares.sum(), 1e-300)


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        lang: str = "lang", topic: str | None = None, topics: int = 8,
        targets: Mapping[str, Mapping[str, float]] | None = None, temperature: float = 0.7,
        share: float = 0.7, least_share: float = 0.01, seed: int = 17) -> DataFrame:
    """Choose about ``share`` of all tokens so that the mix comes close to its targets.

    ``targets`` may name shares for the dimensions ``source``, ``lang`` and ``topic``, for example
    ``{"lang": {"en": 0.5, "fr": 0.3}}``; names left out divide the rest. Without it, a dimension
    aims at its present shares to the power of ``temperature``, which favours small groups.
    Sources and languages below ``least_share`` of all tokens are weighted together unless a
    target names them, so the table of weights has a fixed bound. Tokens are words. Without a
    ``topic`` column, the topic is the class of vocabulary a document draws on most.

    Returns one row per input row: ``document`` (the row as a struct), ``source``, ``lang``,
    ``topic``, ``n_tokens``, ``probability`` and ``kept``. The choice depends on ``seed`` and the
    key only, so repeated rows are kept or left together. Nulls form groups of their own; texts
    without a word have no tokens and are kept like others of their cell.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("tokens long, topic int")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            words = (t or "").encode("utf-8", "surrogatepass").split()
            found.append((len(words), 0 if topic else vocabulary_topic(words, topics)))
        return pd.DataFrame(found, columns=["tokens", "topic"])

    def label(name: str) -> Column:
        return F.coalesce(docs[name].cast("string"), F.lit("null"))

    marked = docs.select(
        as_row(docs).alias("document"), label(source).alias("source"), label(lang).alias("lang"),
        (label(topic) if topic else F.lit(None).cast("string")).alias("topic"),
        counted(docs[text].cast("string")).alias("counted"),
    ).withColumn("topic", F.coalesce("topic", F.col("counted.topic").cast("string")))
    cells = stage(marked.groupBy(*DIMENSIONS).agg(F.sum("counted.tokens").alias("mass")),
                  "mixture-cells")
    total = cells.agg(F.sum("mass")).first()[0] or 0
    wanted = targets or {}
    alone = {}
    for d in DIMENSIONS:
        large = cells.groupBy(d).agg(F.sum("mass").alias("mass")).where(
            F.col("mass") >= least_share * total)
        alone[d] = sorted({r[d] for r in large.collect()} | set(wanted.get(d, ())))

    def grouped(df: DataFrame) -> DataFrame:
        return df.select("*", *[F.when(F.col(d).isin(alone[d]), F.col(d)).otherwise(REST)
                                .alias(f"{d}_group") for d in DIMENSIONS])

    names = [f"{d}_group" for d in DIMENSIONS]
    table = grouped(cells).groupBy(*names).agg(F.sum("mass").alias("mass")).toPandas()
    mass = table["mass"].to_numpy(float)
    groups, aims = [], []
    for d, column in zip(DIMENSIONS, names):
        group, found = pd.factorize(table[column], sort=True)
        groups.append(group)
        aims.append(_targets(list(found), np.bincount(group, mass, minlength=len(found)),
                             wanted.get(d), temperature))
    table["probability"] = rake(mass, groups, aims, share)
    weights = docs.sparkSession.createDataFrame(
        table[[*names, "probability"]].to_dict("records"),
        ", ".join(f"{n} string" for n in names) + ", probability double")
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("document")[key]), 11) / 2.0**53
    return (
        grouped(marked).join(F.broadcast(weights), names)
        .select("document", *DIMENSIONS, F.col("counted.tokens").alias("n_tokens"), "probability",
                (chance < F.col("probability")).alias("kept"))
    )
