"""Score documents for toxicity with a text classifier that is trained on labelled ones."""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.text import as_row
from pixelstats.llm.toxic_model import BUCKETS, ToxicModel, encoded
from pixelstats.session import ship_package, stage

CHUNK_WORDS = 4_000_000
BROADCAST_LABELS = 2_000_000  # more labels are joined by a shuffle of the texts


@dataclass
class ToxicityJudge:
    """A trained model, and the score from which a text of each language counts as toxic.

    ``model`` is null if there was nothing to learn from; all scores are then 0.
    """

    model: ToxicModel | None = None
    threshold: float = 0.5
    by_language: dict[str, float] = field(default_factory=dict)

    def threshold_of(self, lang: Column) -> Column:
        """The language's own threshold, or the common one for languages with too few labels."""
        if not self.by_language:
            return F.lit(self.threshold)
        own = F.create_map(*[F.lit(x) for pair in self.by_language.items() for x in pair])
        return F.coalesce(F.try_element_at(own, lang), F.lit(self.threshold))


def _encoded_chunks(batches: Iterator[pd.DataFrame]
                    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Encoded texts, where each starts, and whether it is toxic; some millions of words at a time."""
    texts, toxic, held = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = np.array([len(x) for x in texts], np.int64)
        return np.concatenate(texts), np.cumsum(n) - n, np.array(toxic) == 1

    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            texts.append(encoded([text])[0])
            toxic.append(label)
            held += len(texts[-1])
            if held >= CHUNK_WORDS:
                yield joined()
                texts, toxic, held = [], [], 0
    if texts:
        yield joined()


def _common_words(texts: DataFrame, min_texts: int) -> np.ndarray:
    """Which buckets of words and stems occur in at least ``min_texts`` texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(BUCKETS + 1, np.int64)
        for rows, starts, _ in _encoded_chunks(batches):
            for a, b in zip(starts, np.append(starts[1:], len(rows))):
                n[np.unique(rows[a:b])] += 1
        found = np.flatnonzero(n[:BUCKETS])
        yield pd.DataFrame({"bucket": found, "n": n[found]})

    found = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_texts).select("bucket").toArrow()
    common = np.zeros(BUCKETS + 1, bool)
    common[found["bucket"].to_numpy()] = True
    return common


def _train_together(model: ToxicModel, state: dict, texts: DataFrame, min_steps: int) -> None:
    """Let every partition train its own copy of the model, and take the mean of what they learnt.

    A word counts with the partitions that have met it. Few texts are read more often.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model, state))
    columns = [f"v{i}" for i in range(model.embedding.shape[1] + 1)]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, now = copy.deepcopy(shared.value)  # a later task may start from the same value
        learnt = False
        for rows, starts, toxic in _encoded_chunks(batches):
            own.learn(rows, starts, toxic, now, max(1, -(-min_steps * 32 // len(starts))))
            learnt = True
        if learnt:
            numbers, values = own.changes(now)
            yield pd.DataFrame(values, columns=columns).assign(number=numbers)

    found = texts.mapInPandas(
        train, ", ".join(f"{c} float" for c in columns) + ", number int").groupBy("number").agg(
        *[F.avg(c).alias(c) for c in columns]).toArrow()
    shared.unpersist()
    model.take(found["number"].to_numpy(),
               np.column_stack([found[c].to_numpy() for c in columns]).astype(np.float32), state)


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, n: np.ndarray | None = None) -> float:
    """The cut with the best F1, in the middle of the gap between the scores beside it.

    ``toxic`` tells how many of the ``n`` texts (by default one) with each score are toxic.
    """
    order = np.argsort(-scores, kind="stable")
    n = np.ones(len(scores)) if n is None else n[order]
    scores, toxic = scores[order], toxic[order]
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(n) + toxic.sum())
    f1[:-1][scores[:-1] == scores[1:]] = -1  # equal scores can't be parted
    best = int(f1.argmax())
    below = scores[best + 1] if best + 1 < len(scores) else 0.0
    return float((scores[best] + below) / 2)


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   lang: str = "lang", label: str = "toxic", texts_per_task: int = 8000,
                   min_texts: int = 4, min_labels: int = 20) -> ToxicityJudge:
    """Train on all labelled documents.

    Four fifths of them train the model, about ``texts_per_task`` in each task; where there are
    more, the tasks start from a model that has seen as many, and then learn side by side. The
    others set the thresholds, to four decimals: one for each language with at least ``min_labels``
    toxic and as many clean texts among them, one for all the rest. The language is no input of the
    model, and neither are words found in fewer than ``min_texts`` texts. Labels without a document,
    null labels and null keys are ignored; a null text counts as empty.
    """
    spark = ship_package(docs.sparkSession)
    wanted = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("toxic")).where(
        "key is not null and toxic is not null")
    n = wanted.count()
    tasks = max(1, -(-n * 4 // (5 * texts_per_task)))
    order = F.xxhash64("key", F.lit(13))
    found = stage(
        docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"),
                    docs[lang].cast("string").alias("lang")).join(
            F.broadcast(wanted) if n <= BROADCAST_LABELS else wanted, "key")
        .select("lang", "toxic", "text", order.alias("order"))
        .sortWithinPartitions("order", "toxic", "text"), "labelled-texts")
    learn = found.where("pmod(order, 5) > 0").select("text", "toxic", "order").coalesce(tasks)
    kinds = {r.toxic for r in learn.select((F.col("toxic") == 1).alias("toxic")).distinct().collect()}
    if len(kinds) < 2:
        return ToxicityJudge()
    model = ToxicModel()
    state = model.start(_common_words(learn, min_texts))
    if tasks > 1:
        first = learn.where(F.pmod(F.shiftright("order", 8), F.lit(tasks)) == 0)
        _train_together(model, state, first.coalesce(1), 400)
    for _ in range(2):
        _train_together(model, state, learn, 200 if tasks == 1 else 1)
    judge = ToxicityJudge(model)
    trained = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trained.value.scores(texts.tolist()))

    known = found.where("pmod(order, 5) = 0").select(
        "lang", F.round(score("text"), 4).alias("score"), (F.col("toxic") == 1).cast("int").alias("t"))
    levels = known.groupBy("lang", "score").agg(
        F.sum("t").alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas()

    def enough(own: pd.DataFrame) -> bool:
        return min(own["toxic"].sum(), (own["n"] - own["toxic"]).sum()) >= min_labels

    def threshold(own: pd.DataFrame) -> float:
        return _best_threshold(*(own[c].to_numpy() for c in ("score", "toxic", "n")))

    if enough(levels):
        judge.threshold = threshold(levels)
    judge.by_language = {one: threshold(own) for one, own in levels.groupby("lang") if enough(own)}
    return judge


def judge_toxicity(docs: DataFrame, judge: ToxicityJudge, text: str = "text",
                   lang: str = "lang") -> DataFrame:
    """Score whole texts from 0 to 1.

    Returns one row per input row: ``document`` (the row as a struct), ``score``, and ``toxic``,
    whether the score reaches the threshold of the row's language. A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    score = F.lit(0.0)
    if judge.model:
        model = docs.sparkSession.sparkContext.broadcast(judge.model)

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(model.value.scores(texts.tolist()))

        score = of(docs[text].cast("string"))
    return docs.select(
        as_row(docs).alias("document"), score.alias("score"),
        judge.threshold_of(docs[lang].cast("string")).alias("threshold"),
    ).select("document", "score", (F.col("score") >= F.col("threshold")).alias("toxic"))
