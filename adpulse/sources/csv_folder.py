"""Reading a folder of delivered CSV files, large ones in parallel.

Spark cuts large files into splits at line ends.  Its CSV reader drops the first
line of a file in the split that starts the file, whatever that line says, so
headers are told by their position and no task has to see a whole file.  Lines
are taken whole here; ``adpulse.sources.landed`` parses them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A line has one field unless it holds this character; then the reader
# delivers it as one that doesn't fit, also whole.
NO_SEPARATOR = "\x01"


def folder_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """``source_file`` (``<feed>/<name>.csv``) and ``line`` of every line below the
    headers of the files in ``folder/<feed>/``.  Blank lines are left out, also
    before a header; lines end with LF or CRLF."""
    reader = spark.read.schema("field string, whole string").options(
        header=True, sep=NO_SEPARATOR, quote="", escape="", lineSep="\n", mode="PERMISSIVE", columnNameOfCorruptRecord="whole")
    try:
        lines = reader.csv(f"{folder}/{feed}").select("field", "whole", F.col("_metadata.file_name").alias("name"))
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], "source_file string, line string")
    line = F.regexp_replace(F.coalesce("whole", "field"), "\r$", "")
    name = F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B")))
    return lines.select(F.concat(F.lit(f"{feed}/"), name).alias("source_file"), line.alias("line")).where("line <> ''")
