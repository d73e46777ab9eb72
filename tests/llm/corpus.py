"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "fields",
    "size",
    "key",
    "digest",
    "kept",
    "guess",
    "word",
    "spans",
    "host",
    "count",
)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, then repartition."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any columns in ``extra_ddl``, and the conflicting columns."""
    return add_conflicting_columns(
        make_df(
            spark,
            ", ".join(filter(None, ["doc_id long, text string", extra_ddl])),
            rows,
        )
    )


def generate_text(seed: int, word_count: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``word_count`` random words."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=word_count)
    )


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, null ids, a duplicate id and a duplicate row."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, generate_text(-4, 40_000)),
        (-5, "no\u00a0break \u2003 Zoë 😀 漢字 \x00 \x1c end"),
        (None, generate_text(-6, 30)),
        (None, None),
        (-7, generate_text(-7, 30)),
        (-7, generate_text(-8, 30)),
        (-9, generate_text(-9, 30)),
        (-9, generate_text(-9, 30)),
    ]


def generate_tokenizer_edge_cases(count: int) -> list[str]:
    """Generate random strings from fragments that tokenizers handle differently."""
    parts = [
        *"ab'sTtdm 1.!\n\t",
        "  ",
        "'re",
        "'ll",
        "'ve",
        "the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "é",
        "ß",
        "漢",
        "😀",
    ]
    parts += [
        "\u00a0",
        "\u0085",
        "\u2003",
        "\x1c",
        "\x00",
        "²",
        "\u0301",
        "\U00011f02",
        "\U0010ffff",
        " " * 17,
        "====",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(count)]
