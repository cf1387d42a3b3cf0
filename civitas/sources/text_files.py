"""Reading text exports by path, every line with its position in the files.

Large files are read in blocks by many tasks.  Positions follow the names of the files and the
order of lines in each.  The lines are read once and saved with their block; the lines of every
block are counted, and each line then gets the count of all earlier blocks added to its place in its
own.  No task ever sees all lines, and no later change of how files are split moves or loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.operators.joins import small_side
from civitas.session import saved_copy


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of the UTF-8 text file or folder of files at ``path``, numbered from 1.

    A line ends at a line feed, a carriage return, or both; the ending is not part of it.  Every
    line is kept, the header and empty ones included.
    """
    read = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),  # a block is read in order by one task
    )
    lines = saved_copy(read, "text_files", "lines")
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = saved_copy(blocks, "text_files", "blocks")  # else every use below counts all lines again
    # One row per block of a file; files come first, so that the window is over few rows each.
    files = blocks.groupBy("file").agg(F.sum("n").alias("n_file"))
    before_file = F.sum("n_file").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    before_block = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.join(files.select("file", F.coalesce(before_file, F.lit(0)).alias("before")), "file")
    starts = starts.select("file", "block", "first", (F.col("before") + F.coalesce(before_block, F.lit(0))).alias("start"))
    return lines.join(small_side(starts), ["file", "block"]).select((F.col("start") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")
