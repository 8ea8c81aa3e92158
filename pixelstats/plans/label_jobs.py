"""Human look labels of images: consensus, colour signatures and a colour-based classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelstats.functions.colour import hex_colour
from pixelstats.operators import coverage as cov
from pixelstats.operators import profiles, reliability
from pixelstats.plans.image_jobs import histogram
from pixelstats.session import new_scratch_folder, stage
from pixelstats.sources.tables import IMAGE_LABELS, read_table

LABELS = ("dusk", "canopy", "lagoon", "frost", "ember", "meadow")
# Colour features: 2 bits per channel, 64 bins of the share vector. Finer bins (512) and
# hue/saturation/value bins both scored lower on held-out labelled images.
FEATURE_BITS = 2
FEATURE_BINS = 1 << (3 * FEATURE_BITS)
REG_PARAM = 0.1


def usable_votes(labels: DataFrame) -> DataFrame:
    """image_path, labeller and label, one row per labeller and image, from raw label rows.

    Labels are trimmed and lower-cased; empty ones are ignored; each labeller's latest row per image
    counts (ties to the smallest label).
    """
    norm = F.lower(F.regexp_replace("label", r"^\s+|\s+$", ""))
    usable = (
        labels.dropDuplicates()
        .withColumn("label", norm)
        .where(F.col("label").isNotNull() & (F.col("label") != ""))
    )
    return usable.groupBy("image_path", "labeller").agg(
        F.min_by("label", F.struct(-F.unix_micros(F.col("labelled_at").cast("timestamp")),
                                   F.col("label"))).alias("label")
    )


def consensus(labels: DataFrame) -> DataFrame:
    """One agreed label per image from raw (image_path, label, labeller, labelled_at) rows.

    Of the :func:`usable_votes`, the most frequent label wins, ties to the smallest label.
    """
    latest = usable_votes(labels)
    votes = latest.groupBy("image_path", "label").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("image_path").agg(
        F.min_by(F.struct("label", "votes"), F.struct(-F.col("votes"), F.col("label"))).alias("w"),
        F.sum("votes").alias("labellers"),
    ).select(
        "image_path",
        F.col("w.label").alias("label"),
        F.col("w.votes").alias("votes"),
        "labellers",
        (F.col("w.votes") / F.col("labellers")).alias("agreement"),
    )


def label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consensus(read_table(spark, tables_dir, IMAGE_LABELS))


RELIABLE_LABELS = "reliable_labels"


def labeller_reliability(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """How often each labeller is right, judged by how far others agree, without known answers.

    Also writes each image's most probable label, in which reliable labellers weigh more.
    """
    out = (output_path or new_scratch_folder(spark, "reliability")).rstrip("/")
    votes = stage(usable_votes(read_table(spark, tables_dir, IMAGE_LABELS)), "votes")
    accuracies = reliability.accuracies(votes)
    reliability.most_probable_labels(votes, accuracies).write.mode("overwrite").parquet(
        f"{out}/{RELIABLE_LABELS}")
    return accuracies


def label_colour_signature(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k colours by coverage over the images carrying each consensus label."""
    labelled = label_consensus(spark, tables_dir).select("image_path", "label")
    h = histogram(spark, tables_dir).where(F.col("colour").isNotNull()).join(labelled, "image_path")
    counts = cov.with_coverage(cov.colour_counts(h, "label"), "label").withColumn(
        "hex_colour", hex_colour("colour")
    )
    w = Window.partitionBy("label").orderBy(F.col("total_pixel_count").desc(), "hex_colour")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("label", "rank", "hex_colour", "total_pixel_count", "coverage_percentage")


def colour_features(histogram_rows: DataFrame) -> DataFrame:
    """image_path and a dense feature vector describing the image's colour distribution.

    The vector holds the square roots of shares over 64 colour bins (the Hellinger embedding,
    which keeps a few large colours from dominating a linear model) followed by the mean and
    standard deviation of each channel, scaled to 0-1.
    """
    from pyspark.ml.functions import array_to_vector

    s = profiles.shares(histogram_rows)
    top = (1 << FEATURE_BITS) - 1
    binned = s.select(
        "image_path",
        (
            F.shiftright("colour", 16 + 8 - FEATURE_BITS).bitwiseAND(top) * (1 << 2 * FEATURE_BITS)
            + F.shiftright("colour", 8 + 8 - FEATURE_BITS).bitwiseAND(top) * (1 << FEATURE_BITS)
            + F.shiftright("colour", 8 - FEATURE_BITS).bitwiseAND(top)
        ).alias("bin"),
        "share",
    ).groupBy("image_path", "bin").agg(F.sum("share").alias("share"))
    per_image = binned.groupBy("image_path").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "share"))).alias("m")
    )
    channel = {name: F.shiftright("colour", shift).bitwiseAND(255) / 255.0
               for name, shift in (("r", 16), ("g", 8), ("b", 0))}
    moments = s.groupBy("image_path").agg(
        *[F.sum(c * F.col("share")).alias(f"m_{n}") for n, c in channel.items()],
        *[F.sum(c * c * F.col("share")).alias(f"q_{n}") for n, c in channel.items()],
    )
    bins = F.transform(
        F.sequence(F.lit(0), F.lit(FEATURE_BINS - 1)),
        lambda i: F.sqrt(F.coalesce(F.element_at("m", i), F.lit(0.0))),
    )
    means = [F.col(f"m_{n}") for n in "rgb"]
    stds = [F.sqrt(F.greatest(F.lit(0.0), F.col(f"q_{n}") - F.col(f"m_{n}") ** 2)) for n in "rgb"]
    dense = F.concat(bins, F.array(*means, *stds))
    return per_image.join(moments, "image_path").select(
        "image_path", array_to_vector(dense).alias("features")
    )


def train_classifier(features: DataFrame, labels: DataFrame):
    """Multinomial logistic regression from colour features to consensus labels."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer

    data = features.join(labels.select("image_path", "label"), "image_path")
    indexer = StringIndexer(inputCol="label", outputCol="y").fit(data)
    model = LogisticRegression(
        featuresCol="features", labelCol="y", maxIter=300, regParam=REG_PARAM, family="multinomial"
    ).fit(indexer.transform(data))
    return indexer, model


def predict(indexer, model, features: DataFrame) -> DataFrame:
    """image_path, predicted label and its probability."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    names = F.array(*[F.lit(x) for x in indexer.labels])
    probs = vector_to_array("probability")
    return scored.select(
        "image_path",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("label"),
        F.array_max(probs).alias("confidence"),
    )


def colour_label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look labels for readable images without a consensus label, learned from labelled ones."""
    feats = colour_features(stage(histogram(spark, tables_dir), "histogram"))
    labels = label_consensus(spark, tables_dir)
    indexer, model = train_classifier(feats, labels)
    unlabelled = feats.join(labels.select("image_path"), "image_path", "left_anti")
    return predict(indexer, model, unlabelled)


# Reference SQL (DuckDB dialect) for label consensus.
LABEL_CONSENSUS_SQL = """
WITH u AS (
    SELECT DISTINCT image_path, lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS label,
           labeller, labelled_at, label AS raw_label
    FROM image_labels
), usable AS (
    SELECT * FROM u WHERE label IS NOT NULL AND label <> ''
), latest AS (
    SELECT image_path, labeller, label FROM (
        SELECT *, row_number() OVER (PARTITION BY image_path, labeller
                                     ORDER BY labelled_at DESC, label) AS rn
        FROM usable
    ) WHERE rn = 1
), votes AS (
    SELECT image_path, label, count(*) AS votes FROM latest GROUP BY ALL
)
SELECT image_path, label, votes::BIGINT AS votes, labellers::BIGINT AS labellers,
       votes / labellers AS agreement
FROM (
    SELECT *, sum(votes) OVER (PARTITION BY image_path) AS labellers,
           row_number() OVER (PARTITION BY image_path ORDER BY votes DESC, label) AS rn
    FROM votes
) WHERE rn = 1
"""
