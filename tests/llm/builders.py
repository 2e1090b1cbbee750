"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "é",
    "a\x00b",
    "日本語  🙂",
    "x" * 5000,
    "la " * 900,
]

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred ids n_words n_bytes n_removed removed_spans kept_text kept_bytes "
    "spans held node class_id kept digest label item_ids contaminated leak_score start size count "
    "vector n_links height origin position"
).split()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with IDs from 0 and conflicting column names."""
    return rows(spark, enumerate(texts))


def rows(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, records, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.withColumns({name: lit("clash") for name in extra_columns})


def words(rng: Random, n_words: int) -> list[str]:
    """Generate random words varied enough to avoid accidentally repeated sequences."""
    letters = "abcdeéfghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def generate_overlapping_texts(rng: Random, n_texts: int) -> list[str]:
    """Generate texts mixing random words with variable-length excerpts from shared passages."""
    passages = [words(rng, 150) for _ in range(4)]

    def generate_segment() -> str:
        start = rng.randrange(100)
        excerpt = rng.choice(passages)[start : start + rng.randint(1, 110)]
        return (
            " ".join(excerpt)
            if rng.random() < 0.5
            else generate_text(rng, rng.randint(1, 60))
        )

    def generate_document() -> str:
        return rng.choice(" \n\t").join(
            generate_segment() for _ in range(rng.randint(1, 4))
        )

    return [generate_document() for _ in range(n_texts)]
