"""JVM-side image codec UDFs.

Spark has no built-in function that decodes a binary column of image files, so the library ships
``ImageCodec.java``, ``ColourCounter.java`` and ``Pictures.java``: thin UDFs over the JDK's ``javax.imageio`` readers and
writers, the same codecs Spark's ``image`` data source relies on. :func:`register_image_codec` compiles the source
once per driver process with ``javac`` against Spark's own jars, adds the jar to the session (which
ships it to every executor) and registers the SQL functions:

``pixelstats_decode(content binary)``
    ``struct<format string, width int, height int, rgb binary, reason string>``
``pixelstats_count(content binary, quantised boolean)``
    ``struct<format string, width int, height int, reason string, colours array<int>,
    pixels array<bigint>>``
``pixelstats_subject(content binary, quantised boolean)``
    the same, without the pixels of the background
``pixelstats_preview(content binary, max_side int)``
    ``struct<width int, height int, rgb binary, reason string>``
``pixelstats_objects(content binary, min_pixels int)``
    ``struct<reason string, objects array<struct<x int, y int, width int, height int,
    pixel_count bigint, r_sum bigint, g_sum bigint, b_sum bigint>>>``
``pixelstats_encode(width int, height int, rgb binary, format string)``
    ``binary``

A prebuilt jar can be supplied through the ``spark.pixelstats.codecJar`` setting instead.
"""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import tempfile
import threading

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DECODE_FUNCTION = "pixelstats_decode"
ENCODE_FUNCTION = "pixelstats_encode"
COUNT_FUNCTION = "pixelstats_count"
SUBJECT_FUNCTION = "pixelstats_subject"
PREVIEW_FUNCTION = "pixelstats_preview"
OBJECTS_FUNCTION = "pixelstats_objects"

DECODED_TYPE = StructType(
    [
        StructField("format", StringType()),
        StructField("width", IntegerType()),
        StructField("height", IntegerType()),
        StructField("rgb", BinaryType()),
        StructField("reason", StringType()),
    ]
)

COUNTED_TYPE = StructType(
    [
        StructField("format", StringType()),
        StructField("width", IntegerType()),
        StructField("height", IntegerType()),
        StructField("reason", StringType()),
        StructField("colours", ArrayType(IntegerType(), False)),
        StructField("pixels", ArrayType(LongType(), False)),
    ]
)

PREVIEW_TYPE = StructType(
    [
        StructField("width", IntegerType()),
        StructField("height", IntegerType()),
        StructField("rgb", BinaryType()),
        StructField("reason", StringType()),
    ]
)

OBJECTS_TYPE = StructType(
    [
        StructField("reason", StringType()),
        StructField("objects", ArrayType(StructType(
            [StructField(n, IntegerType()) for n in ("x", "y", "width", "height")]
            + [StructField(n, LongType()) for n in ("pixel_count", "r_sum", "g_sum", "b_sum")]
        ), False)),
    ]
)

_SOURCES = [os.path.join(os.path.dirname(__file__), name)
            for name in ("ImageCodec.java", "ColourCounter.java", "Pictures.java")]
_CODEC = "pixelstats.jvm.ImageCodec"
_COUNTER = "pixelstats.jvm.ColourCounter"
_PICTURES = "pixelstats.jvm.Pictures"
_lock = threading.Lock()
_built_jars: dict[str, str] = {}
_added: set[tuple[int, str]] = set()
_registered: set[int] = set()


def _spark_jars_dir() -> str:
    from pyspark.find_spark_home import _find_spark_home

    return os.path.join(_find_spark_home(), "jars")


def build_jar(sources: list[str], name: str) -> str:
    """Compile Java sources into a jar in a fresh driver-side folder, once per driver process."""
    with _lock:
        if name in _built_jars and os.path.exists(_built_jars[name]):
            return _built_jars[name]
        missing = [tool for tool in ("javac", "jar") if shutil.which(tool) is None]
        if missing:
            raise RuntimeError(
                f"building {name} needs a JDK ({', '.join(missing)} not found); "
                f"install one on the driver or set spark.pixelstats.{name}Jar to a built jar"
            )
        work = tempfile.mkdtemp(prefix=f"pixelstats-{name}-")
        classes = os.path.join(work, "classes")
        os.makedirs(classes)
        classpath = os.pathsep.join(glob.glob(os.path.join(_spark_jars_dir(), "*.jar")))
        subprocess.run(
            ["javac", "-nowarn", "--release", "17", "-cp", classpath, "-d", classes, *sources],
            check=True,
            capture_output=True,
        )
        jar = os.path.join(work, f"pixelstats-{name}.jar")
        subprocess.run(["jar", "cf", jar, "-C", classes, "."], check=True, capture_output=True)
        _built_jars[name] = jar
        return jar


def java_object(spark: SparkSession, sources: list[str], name: str, class_name: str):
    """A new object of a class compiled from ``sources``, which executors can load as well."""
    jar = spark.conf.get(f"spark.pixelstats.{name}Jar", None) or build_jar(sources, name)
    key = (spark._jsparkSession.hashCode(), name)
    if key not in _added:
        spark.sql(f"ADD JAR '{jar}'")
        _added.add(key)
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    return loader.loadClass(class_name).newInstance()


def register_image_codec(spark: SparkSession) -> None:
    """Make pixelstats_decode and pixelstats_encode callable in this session's SQL."""
    key = spark._jsparkSession.hashCode()
    if key in _registered:
        return
    jar = spark.conf.get("spark.pixelstats.codecJar", None) or build_jar(_SOURCES, "codec")
    spark.sql(f"ADD JAR '{jar}'")
    spark.udf.registerJavaFunction(DECODE_FUNCTION, _CODEC + "$Decode", DECODED_TYPE)
    spark.udf.registerJavaFunction(ENCODE_FUNCTION, _CODEC + "$Encode", BinaryType())
    spark.udf.registerJavaFunction(COUNT_FUNCTION, _COUNTER + "$Count", COUNTED_TYPE)
    spark.udf.registerJavaFunction(SUBJECT_FUNCTION, _COUNTER + "$Subject", COUNTED_TYPE)
    spark.udf.registerJavaFunction(PREVIEW_FUNCTION, _PICTURES + "$Preview", PREVIEW_TYPE)
    spark.udf.registerJavaFunction(OBJECTS_FUNCTION, _PICTURES + "$Objects", OBJECTS_TYPE)
    _registered.add(key)
