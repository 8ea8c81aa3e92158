"""How far labellers can be trusted, estimated together with the labels they disagree about.

Labels that trusted labellers chose are more probable, and labellers who chose probable labels are
trusted more. Both are worked out in turn until they settle. Votes are a DataFrame with one row per
``image_path`` and ``labeller``, and their ``label``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelstats.session import stage

SETTLED = 1e-6
MAX_ROUNDS = 100


def _accuracies(votes: DataFrame, probabilities: DataFrame) -> DataFrame:
    """labeller, votes and accuracy: the mean probability of the labels they chose, smoothed."""
    return votes.join(probabilities, ["image_path", "label"]).groupBy("labeller").agg(
        F.count(F.lit(1)).alias("votes"), F.sum("probability").alias("right")
    ).select("labeller", "votes", ((1 + F.col("right")) / (2 + F.col("votes"))).alias("accuracy"))


def label_probabilities(votes: DataFrame, accuracies: DataFrame, n_labels: int) -> DataFrame:
    """image_path, label, probability of every label chosen for an image, and ``other``, the
    probability of each label that nobody chose for it.

    A labeller with accuracy a is right with that probability, and picks each other label with
    (1 - a) / (n_labels - 1). Sums of logarithms keep products over many votes from vanishing.
    """
    wrong = (1 - F.col("accuracy")) / max(n_labels - 1, 1)
    support = votes.join(accuracies.select("labeller", "accuracy"), "labeller").groupBy(
        "image_path", "label").agg(F.sum(F.log("accuracy") - F.log(wrong)).alias("support"))
    # A label without votes has support 0.
    totals = support.groupBy("image_path").agg(
        F.greatest(F.max("support"), F.lit(0.0)).alias("top"),
        F.collect_list("support").alias("all"),
    ).withColumn("total", F.aggregate(
        "all", (n_labels - F.size("all")) * F.exp(-F.col("top")),
        lambda sum_, s: sum_ + F.exp(s - F.col("top")))).drop("all")
    return support.join(totals, "image_path").select(
        "image_path", "label",
        (F.exp(F.col("support") - F.col("top")) / F.col("total")).alias("probability"),
        (F.exp(-F.col("top")) / F.col("total")).alias("other"))


def accuracies(votes: DataFrame) -> DataFrame:
    """labeller, votes and accuracy, from a stored table of votes.

    Every round reads the votes and the accuracies that the round before it wrote.
    """
    n_labels = votes.select("label").distinct().count()
    counts = votes.groupBy("image_path", "label").agg(F.count(F.lit(1)).alias("n"))
    probabilities = counts.join(
        votes.groupBy("image_path").agg(F.count(F.lit(1)).alias("of")), "image_path"
    ).select("image_path", "label", (F.col("n") / F.col("of")).alias("probability"))
    current = stage(_accuracies(votes, probabilities), "accuracies")
    for _ in range(MAX_ROUNDS - 1):
        before = current.select("labeller", F.col("accuracy").alias("before"))
        current = stage(
            _accuracies(votes, label_probabilities(votes, current, n_labels)), "accuracies")
        change = current.join(before, "labeller").agg(
            F.max(F.abs(F.col("accuracy") - F.col("before")))).first()[0]
        if change is None or change <= SETTLED:
            break
    return current


def most_probable_labels(votes: DataFrame, accuracies: DataFrame) -> DataFrame:
    """Each image's most probable label and its probability, ties to the smallest label.

    Where the only voters are mostly wrong, that can be a label which none of them chose.
    """
    labels = stage(votes.select("label").distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("label"))), "labels")
    chosen = label_probabilities(votes, accuracies, labels.count()).join(labels, "label")
    images = chosen.groupBy("image_path").agg(
        F.min_by(F.struct("number", "probability"),
                 F.struct(-F.col("probability"), "number")).alias("best"),
        F.max("other").alias("other"), F.collect_list("number").alias("numbers"))
    unchosen = F.array_min(F.array_except(
        F.sequence(F.lit(1), F.size("numbers") + 1), F.col("numbers")))
    better = (F.col("other") > F.col("best.probability")) | (
        (F.col("other") == F.col("best.probability")) & (unchosen < F.col("best.number")))
    exists = unchosen <= F.lit(labels.count())
    return images.select(
        "image_path",
        F.when(better & exists, unchosen).otherwise(F.col("best.number")).alias("number"),
        F.when(better & exists, F.col("other")).otherwise(
            F.col("best.probability")).alias("probability"),
    ).join(labels, "number").select("image_path", "label", "probability")
