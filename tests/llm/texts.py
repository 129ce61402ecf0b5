"""Test helpers for generating synthetic text and document DataFrames."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablegate import llm
from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ce di fo gu hé ja kö li mu na or pe qui ra so ta ul ve zy".split()
# Column names the jobs use internally, which could collide with input columns.
CONFLICTING_COLUMNS = """
    doc version row host words lines count size start stop seed key shard trigger digest score kept rank
    chains hits item_id quality target n_words token_ids matches deleted path n_tokens component_id _right_doc
""".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replaced(words: list[str], *positions: int) -> list[str]:
    return [
        f"other{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, texts: list[str | None], ids=None, sources=None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs count up from 0 unless `ids` is given."""
    records = zip(ids or range(len(texts)), texts, sources or ["site"] * len(texts))
    rows = [
        (doc_id, body, "xx", source, None if body is None else len(body))
        for doc_id, body, source in records
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, *rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sql_file(name: str) -> str:
    return Path(llm.__file__).with_name(f"{name}.sql").read_text()
