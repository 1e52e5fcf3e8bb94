"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmpanel.sources.tables import create_local_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket copies count digest item_id kept key label n_words node rate row_key score size "
    "start target weight words"
).split()


def table(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark: SparkSession, rows, extra_ddl: str = "") -> DataFrame:
    """Create a three-partition DataFrame of ids and text, plus columns with conflicting names."""
    docs = table(
        spark, rows, f"doc_id long, text string{extra_ddl and ', ' + extra_ddl}"
    )
    return docs.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    letters = "abcdeéfghiklmnoprstuü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_words(text: str, positions, prefix: str = "x") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n "),
        (None, generate_text(904, 60)),
        (None, None),
        (905, generate_text(905, 70)),
        (905, generate_text(906, 70)),
        (907, generate_text(907, 80)),
        (907, generate_text(907, 80)),
        (908, generate_text(908, 30_000)),
        (909, "z" * 50_000),
        (-910, "a  b \n\n c\x00d 😀 漢字。 it's <|endoftext|> 3.5, x.\x1c y\x85 "),
    ]
