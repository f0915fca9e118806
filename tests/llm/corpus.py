"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po ha ve".split(),
    "bb": "sch ung ber ei zü tz ach ge st lö".split(),
    "cc": "ба ро ни ку ле мя то ды жи пе".split(),
}


def generate_prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate synthetic text with about ten words per sentence and three sentences per paragraph."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0] for word in words
    ).strip()


ODD_DOCUMENTS = [
    (9001, None, "aa", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n\x0b\x0c", "aa", None),
    (9004, "one", None, "web"),
    (9005, "😀 a b é \x00 İ ẞ <|endoftext|>x", "aa", "web"),
    (9006, "x" * 5000, "aa", "web"),
    (9007, generate_prose(9007, 60_000), "aa", "web"),
    (9008, generate_prose(9008, 80), "aa", "web"),
    (9008, generate_prose(9008, 80), "aa", "web"),
    (9008, generate_prose(9009, 80), "aa", "web"),
    (None, generate_prose(9010, 80), None, None),
    (None, None, None, None),
]


def make_df(
    spark: SparkSession, data: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, each set to the sentinel value `mine`."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("_working0", "row", "a.b", *names))
    )
