"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dimtide.llm.columns import null_safe_lookup_join, temp_column_name
from dimtide.llm.hamming_trie import FINGERPRINT_BITS, build_fingerprint_edges
from dimtide.llm.tasks import make_row_udf
from dimtide.plans.components import connected_components
from dimtide.plans.joins import lookup
from dimtide.plans.scratch import materialize

_SEED = 42


def simhash(shingle_words: int, text: bytes | None) -> int:
    """Return, as a long, the bits set in more than half of the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle is treated as a single shingle; a text with no words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _compute_fingerprint(spark: SparkSession, text: str, shingle_words: int) -> Column:
    return make_row_udf(spark, partial(simhash, shingle_words), "long")(
        F.col(text).cast("binary")
    )


def _assign_duplicate_groups(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(id, fingerprint, group)`` per row; ``group`` is one of the group's fingerprints."""
    fingerprint = _compute_fingerprint(docs.sparkSession, text, shingle_words)
    fingerprints = materialize(docs.select(key, fingerprint).toDF("id", "fingerprint"))
    edges = build_fingerprint_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "root")
    group = F.coalesce("root", "fingerprint").alias("group")
    return materialize(
        lookup(fingerprints, components, ["fingerprint"]).select(
            "id", "fingerprint", group
        )
    )


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``; other columns are not read.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum key in the connected component, and is null only if all of its
    keys are null. Fingerprints are deduplicated first, so exact copies do not affect the search.

    Null and empty texts have fingerprint zero and are matched like any other; long texts are hashed
    in full. Duplicate rows each get a result, and empty input produces empty output.
    """
    assignments = _assign_duplicate_groups(docs, key, text, shingle_words, max_distance)
    component_ids = assignments.groupBy("group").agg(F.min("id").alias("component_id"))
    labelled = lookup(assignments, component_ids, ["group"])
    return labelled.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`group_near_duplicates`.

    The row with the minimum key is kept, with null keys sorted last. Ties are broken by fingerprint
    and then by a hash of all columns, so identical rows are also reduced to one.
    """
    assignments = _assign_duplicate_groups(docs, key, text, shingle_words, max_distance)
    first_row = F.min(F.struct(F.col("id").isNull(), "id", "fingerprint")).alias(
        "first"
    )
    canonical = materialize(
        assignments.groupBy("group")
        .agg(first_row)
        .select("first.id", "first.fingerprint")
    )
    counts = assignments.selectExpr("id", "1 AS rows", "0 AS wins")
    counts = counts.union(canonical.selectExpr("id", "0", "1"))
    id_counts = counts.groupBy("id").agg(
        F.sum("rows").alias("rows"), F.sum("wins").alias("wins")
    )
    duplicate_ids = materialize(id_counts.where("rows > 1 OR wins = 0"))
    retained_docs = null_safe_lookup_join(
        docs, duplicate_ids.select("id"), {"id": F.col(key)}, "anti"
    )
    ambiguous_ids = duplicate_ids.where("wins > 0").select("id")
    if ambiguous_ids.isEmpty():
        return retained_docs

    # When a key is not unique, use the fingerprint to identify the canonical row.
    fingerprint_col = temp_column_name()
    rank_col = temp_column_name()
    candidates = null_safe_lookup_join(docs, ambiguous_ids, {"id": F.col(key)}, "semi")
    candidates = candidates.withColumn(
        fingerprint_col, _compute_fingerprint(docs.sparkSession, text, shingle_words)
    )
    tied = null_safe_lookup_join(
        candidates,
        canonical,
        {"id": F.col(key), "fingerprint": F.col(fingerprint_col)},
        "semi",
    )
    # Spark applies the rank limit within each task, before the shuffle.
    dedup_window = Window.partitionBy(fingerprint_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked = tied.withColumn(rank_col, F.row_number().over(dedup_window))
    return retained_docs.union(
        ranked.where(F.col(rank_col) == 1).drop(fingerprint_col, rank_col)
    )
