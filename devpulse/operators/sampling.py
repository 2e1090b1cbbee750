"""Deterministic sampling of whole repositories, so distinct counts scale with the sample."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from devpulse.functions.columns import all_not_null

_SAMPLE_HASH_BITS = 53


def sample_repositories(source: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample repositories by a seeded hash of their id and return all their nested source rows.

    Adding data never changes whether a repository is sampled, and a larger fraction yields a
    superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be from 0 to 1, got {fraction}")
    repo_hash = shiftrightunsigned(
        xxhash64(lit(seed), "repo.id"), 64 - _SAMPLE_HASH_BITS
    )
    return source.filter(
        all_not_null("repo.id") & (repo_hash < int(fraction * 2**_SAMPLE_HASH_BITS))
    )
