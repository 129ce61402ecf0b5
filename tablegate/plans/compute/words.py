"""Word count job for a folder of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, substring_index

from tablegate.operators.words import count_words
from tablegate.sources.workspace import resolve_output_folder


def count_words_to_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a ``word<TAB>count`` line for each distinct word, and return the counts read back from the output."""
    output_uri = (resolve_output_folder(spark, "word_counts", output) / "counts").uri
    counts = count_words(spark.read.text(folder, recursiveFileLookup=True), "value")
    counts.sortWithinPartitions("word").select(
        concat_ws("\t", "word", "occurrences")
    ).write.text(output_uri)
    word = substring_index("value", "\t", 1)
    count = substring_index("value", "\t", -1)
    return spark.read.text(output_uri).select(
        word.alias("word"), count.cast("long").alias("occurrences")
    )
