"""pixelstats: colour coverage of large image collections on Spark.

Decode JPEG, PNG, GIF and BMP bytes on the executors, count each image's pixels per exact or
quantised colour, aggregate coverage over the corpus, rank colours and save the result tables,
setting unreadable files aside instead of failing. See the README for the job catalogue.
"""

__version__ = "0.1.0"
