"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Operator output and intermediate column names that could collide with input columns.
CLASHING_NAMES = (
    "key",
    "_key",
    "_found",
    "_computed",
    "salt",
    "bytes",
    "name",
    "level",
    "value",
    "score",
    "predicted",
    "kept",
    "fingerprint",
    "root",
    "cuts",
    "removed_chunks",
    "pii_spans",
    "token_ids",
    "place",
    "task",
    "others",
    "a.b `c`",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    "\n\n\t \r\n",
    "a",
    "\x00",
    "two words",
    "it's  I'LL\n\n  we've\u00a0\u2003 x ",
    "日本語のテキスト。次の文！",
    "🙂🏳\ufe0f\u200d🌈 a\u200db",
    "<|endoftext|> </s>",
    "x\x1c\x1d y\x85 z",
    "12345 6.7e8 ٣٤ ½",
    "a\r\nb\r\nc",
    "é" * 3,
    "e\u0301",
)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value "own" for each name in ``CLASHING_NAMES``."""
    return df.selectExpr(
        "*", *[f"'own' AS `{name.replace('`', '``')}`" for name in CLASHING_NAMES]
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate one line of random pseudo-words with occasional full stops."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ren", "tu", "sé", "vo", "pra", "ün", "the")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.12)
        for _ in range(num_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
