"""Word frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, split

WORD_SEPARATORS = r"[ \t\n\r\f]+"


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in ``text_col``, preserving case and punctuation."""
    words = df.select(explode(split(text_col, WORD_SEPARATORS)).alias("word")).where(
        col("word") != ""
    )
    return words.groupBy("word").agg(count("*").alias("occurrences"))
