"""Join documents to results for a subset of them, without shuffling the unmatched texts.

A single-hash Bloom filter of the result ids (at most 16 MB) splits the documents map-side. As it
saturates, false positives send more documents through the join, but the output is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    collect_list,
    conv,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

# Spark builds bitmaps in pages of this many bits.
_PAGE_BITS = 1 << 15
_MAX_PAGES, _BITS_PER_ID = 1 << 12, 64


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Run an `inner`, `left` or `left_anti` join on doc_id. `results` should be materialized.

    `results` is never broadcast: it grows with the corpus, and Spark would estimate its array
    columns from their compressed size. The plan is therefore the same at any scale, so a small run
    is representative of the cost of a large one.
    """
    candidates, unmatched = split_by_id(docs, results)
    joined = candidates.join(results.hint("merge"), "doc_id", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_id(docs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents by doc_id into possible matches in `lookup` and definite non-matches."""
    n_pages = min(lookup.count() * _BITS_PER_ID // _PAGE_BITS + 1, _MAX_PAGES)
    id_hash = xxhash64(col("doc_id").cast("long"))
    page = pmod(shiftright(id_hash, 32), lit(n_pages))
    bit = pmod(id_hash, lit(_PAGE_BITS))
    empty_pages = docs.sparkSession.range(n_pages, numPartitions=1).select(
        "id", lit(None)
    )
    pages = (
        lookup.select(page.alias("page"), bit.alias("bit"))
        .union(empty_pages)
        .repartition("page")
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bits"))
        .agg(sort_array(collect_list(struct("page", "bits")))["bits"])
        .scalar()
    )
    byte = substring(get(pages, page.cast("int")), (bit / 8).cast("int") + 1, 1)
    is_set = getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return docs.filter(is_set), docs.filter(~is_set)
