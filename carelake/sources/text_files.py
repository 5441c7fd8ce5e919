"""Read and write plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory recursively, returning one row per file with its `path` and full `text`."""
    files_df = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")
    )


def write_text_lines(
    df: DataFrame,
    key_col: str,
    text_col: str,
    output_dir: str,
    mode: str = "errorifexists",
) -> None:
    """Write each row's key and text as a tab-separated line. The text must not contain line breaks."""
    df.select(F.concat_ws("\t", key_col, text_col)).write.mode(mode).text(output_dir)
