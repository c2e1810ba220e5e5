"""Decode a binary image column with the JVM's built-in JPEG, PNG, GIF and BMP readers.

Spark's image source uses the same readers, but only on files whose paths the driver has indexed.
This module wraps them in a Java UDF, so they work on any binary column. The UDF is compiled on
first use with Spark's bundled Janino compiler, so the library needs no build step or prebuilt JAR.
"""

import io
import threading
import uuid
import zipfile
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.session import get_checkpoint_dir
from shelfwatch.sources.storage import StoragePath

PIXELS_SCHEMA = "height INT, width INT, rgb BINARY"

_UDF_NAME = "shelfwatch_read_pixels"
_registration_lock = threading.Lock()


def read_pixels(spark: SparkSession, content: Column) -> Column:
    """Decode an image's first frame into ``height``, ``width`` and ``rgb`` bytes, top row first.

    Greyscale is expanded to three channels and alpha is dropped. Null, empty or corrupt content
    returns null. The column is only valid in DataFrames of the given session.
    """
    with _registration_lock:
        if not spark.catalog.functionExists(_UDF_NAME):
            _register_udf(spark)
    return F.call_function(_UDF_NAME, content)


def _register_udf(spark: SparkSession) -> None:
    """Compile the Java UDF and register it directly on the JVM session.

    ``registerJavaFunction`` can't be used: it requires generic signatures, which Janino omits.
    """
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        (resources.files(__package__) / "PixelReader.java").read_text(encoding="utf-8")
    )
    _distribute_jar(spark, compiler.getBytecodes())
    java_udf = (
        compiler.getClassLoader().loadClass("shelfwatch.PixelReader").newInstance()
    )
    java_session = spark._jsparkSession
    return_type = java_session.parseDataType(StructType.fromDDL(PIXELS_SCHEMA).json())
    java_session.udf().register(_UDF_NAME, java_udf, return_type)


def _distribute_jar(spark: SparkSession, classes: Mapping[str, bytes]) -> None:
    """Package the compiled classes as a JAR and add it to the session.

    The JAR stays in the shared checkpoint directory so executors that start later can fetch it.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for class_name, bytecode in classes.items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    jar_path = StoragePath(
        spark, f"{get_checkpoint_dir(spark)}/shelfwatch/pixels-{uuid.uuid4().hex}.jar"
    )
    jar_path.replace_bytes(buffer.getvalue())
    spark.sql(f'ADD JAR "{jar_path.uri()}"')
