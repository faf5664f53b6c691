"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Compute each text's fingerprint and band keys in one pass. Exact duplicates collapse into one node.
2. Shuffle only ids on the band keys. Each bucket with multiple nodes is owned by its lowest node id.
3. Shuffle each text once per bucket owner, rather than once per band, and verify it against the texts that
   share a bucket with it. Each pair is assigned to the first band in which it collides.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    xxhash64,
)

from reachledger.llm.joins import join_lookup_table, quoted
from reachledger.llm.links import Pairs, find_links_in_groups, assign_stripe
from reachledger.llm.minhash import (
    Banding,
    band_keys,
    choose_banding,
    jaccard_matrix,
    hash_shingles,
)
from reachledger.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    split_text_batches,
)
from reachledger.operators.keyed import first_per_key
from reachledger.workspace import work_table

_STRIPE_SHINGLES = 1_000_000


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    target_recall: float = 0.99999,
    max_hashes: int = 160,
    stripe_rows: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

    Documents are linked if their sets of lowercased, whitespace-tokenized shingles have a similarity of at least
    ``threshold``. Recall is ``target_recall`` at the threshold and higher above it; pairs below it are never
    linked. ``n_links`` counts directly linked documents, including exact duplicates.
    ``class_id`` is the lowest id in the connected component, and that document is marked ``kept``.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts are never linked. Rows with a
    null id are dropped. Rows that share an id are deduplicated, keeping the text with the lowest hash.
    Long texts are not truncated. Other columns are ignored, and empty input produces an empty result.
    """
    banding = choose_banding(threshold, target_recall, max_hashes)
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", xxhash64("text"))
    )
    signatures = map_batches(
        texts,
        partial(_compute_signatures, shingle_words=shingle_words, banding=banding),
        "doc_id long, version long, fingerprint binary, n_shingles long, keys array<long>",
    )
    signatures = work_table(first_per_key(signatures, ["doc_id"], ["version"]))
    representative = F.min(
        struct(col("doc_id").alias("node"), "version", "n_shingles", "keys")
    ).alias("first")
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(representative, count("*").alias("copies"))
    )
    nodes = work_table(nodes.select("fingerprint", "first.*", "copies"))

    members = _build_bucket_members(nodes, texts, stripe_rows)
    components = find_links_in_groups(
        members,
        ["owner"],
        partial(_verify_candidates, shingle_words=shingle_words, threshold=threshold),
    )
    clusters = nodes.join(components, "node", "left").select(
        "fingerprint",
        coalesce("root", "node").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return (
        join_lookup_table(
            signatures.select("doc_id", "fingerprint"),
            work_table(clusters.filter("n_links > 0")),
            ["fingerprint"],
        )
        .selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )
        .withColumn("kept", col("doc_id") == col("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, **cluster_options: float) -> DataFrame:
    """Keep one row per ``cluster_by_jaccard`` cluster, choosing the lowest id and preserving all columns."""
    dropped_ids = (
        cluster_by_jaccard(docs, **cluster_options)
        .filter("NOT kept")
        .select("doc_id", lit(False).alias("stays"))
    )
    duplicate_ids = (
        select_id_and_text(docs)
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id", lit(True))
    )
    flagged_ids = work_table(
        dropped_ids.union(duplicate_ids)
        .groupBy("doc_id")
        .agg(bool_and("stays").alias("stays"))
    )

    columns = list(map(quoted, docs.columns))
    valid_docs = docs.filter("doc_id IS NOT NULL")
    unflagged_docs = join_lookup_table(
        valid_docs, flagged_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select(*columns)
    if flagged_ids.filter("stays").isEmpty():
        return unflagged_docs
    duplicate_docs = join_lookup_table(
        valid_docs,
        flagged_ids.filter("stays").select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    deduped_docs = duplicate_docs.groupBy("doc_id").agg(
        min_by(struct(*columns), xxhash64("text")).alias("row")
    )
    return unflagged_docs.union(deduped_docs.select("row.*"))


def _compute_signatures(
    batches: Batches, shingle_words: int, banding: Banding
) -> Batches:
    for batch in split_text_batches(batches):
        hashes, bounds = hash_shingles(batch["text"], shingle_words)
        keys = band_keys(hashes, bounds, banding).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "fingerprint": [
                    hashlib.sha256(hashes[start:stop]).digest()[:16]
                    for start, stop in pairwise(bounds)
                ],
                "n_shingles": np.diff(bounds),
                "keys": pa.FixedSizeListArray.from_arrays(keys, banding.bands).cast(
                    pa.list_(pa.int64())
                ),
            }
        )


def _build_bucket_members(
    nodes: DataFrame, texts: DataFrame, stripe_rows: int
) -> DataFrame:
    """Return one row per (node, bucket owner) pair, with the node's text and the bands that map it to that owner."""
    band_entries = nodes.select(
        "node", "n_shingles", posexplode("keys").alias("band", "key")
    )
    buckets = (
        band_entries.groupBy("key")
        .agg(F.min("node").alias("owner"), count("*").alias("size"))
        .filter("size > 1")
    )
    collisions = join_lookup_table(
        band_entries, work_table(buckets.drop("size")), ["key"], "inner"
    )
    assignments = work_table(
        collisions.groupBy("node", "n_shingles", "owner").agg(
            collect_list("band").alias("bands")
        )
    )

    load_factor = greatest(
        count("*") / stripe_rows,
        least(F.sum("n_shingles") / _STRIPE_SHINGLES, count("*")),
    )
    skewed_owners = work_table(
        assignments.groupBy("owner")
        .agg(ceil(load_factor).alias("stripes"))
        .filter("stripes > 1")
    )
    # The collected list is bounded: a node has at most one assignment per band.
    routes = (
        join_lookup_table(assignments, skewed_owners, ["owner"])
        .fillna({"stripes": 1})
        .groupBy("node")
    )
    routes = routes.agg(
        collect_list(struct("owner", "bands", "stripes")).alias("visits")
    )
    candidates = work_table(
        routes.join(nodes.select("node", "version", "keys", "copies"), "node")
    )

    join_keys = ["node", "version"]
    candidate_texts = join_lookup_table(
        texts.withColumnRenamed("doc_id", "node"),
        candidates.select(join_keys),
        join_keys,
        "left_semi",
    )
    candidates_with_text = first_per_key(candidate_texts, ["node"], ["version"]).join(
        candidates.drop("version"), "node"
    )
    members = candidates_with_text.select(
        "node", "copies", "keys", "text", inline("visits")
    )
    return members.withColumn("stripe", assign_stripe("stripes")).withColumnRenamed(
        "stripes", "partners"
    )


def _verify_candidates(
    tile: pa.RecordBatch, sides: np.ndarray, shingle_words: int, threshold: float
) -> Pairs:
    keys = tile["keys"].flatten().to_numpy().reshape(len(tile), -1)
    is_owned_band = np.zeros(keys.shape, bool)
    is_owned_band[
        tile["bands"].value_parent_indices().to_numpy(),
        tile["bands"].flatten().to_numpy(),
    ] = True
    collisions = keys[:, None] == keys
    first_band = collisions.argmax(axis=2)
    candidates = (
        (sides[:, None] < sides)
        & collisions.any(axis=2)
        & np.take_along_axis(is_owned_band, first_band, axis=1)
    )

    candidate_rows = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
    if len(candidate_rows):
        similarity = jaccard_matrix(
            *hash_shingles(tile["text"].take(candidate_rows), shingle_words)
        )
        left, right = np.nonzero(
            candidates[np.ix_(candidate_rows, candidate_rows)]
            & (similarity >= threshold)
        )
        yield candidate_rows[left], candidate_rows[right]
