"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka ki ko ta tu na ni ma mo ra ri sa".split(),
    "bb": "brum stel vor gen dach lin wald ung zer pfa ein".split(),
    "cc": "lé ou qui ça eau ai ent vo jou ré ieu ra".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "tabs\tand\r\nline ends   　 and   runs of  spaces ",
    "naïve café 漢字かな \U0001f9ff\U0001f600 \x00\x7f é",
    "12345 ... !!!",
    "it's <s> a <|endoftext|> mark ▁ and ▁▁ more",
]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def lines(rng: Random, count: int, lang: str = "aa") -> list[str]:
    return [generate_text(rng, 8, lang) for _ in range(count)]


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(num_partitions)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return table(
        spark,
        "doc_id BIGINT, text STRING",
        enumerate(texts) if ids is None else zip(ids, texts, strict=True),
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name requires quoting. Each column's value is its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*names, "odd.name `here`"))
    )


def extra_columns_preserved(rows: Iterable[dict], *names: str) -> bool:
    return all(
        row[name] == name for row in rows for name in (*names, "odd.name `here`")
    )


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}
