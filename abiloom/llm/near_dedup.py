"""Near-duplicate detection using a MinHash LSH self-join with Bayesian candidate pruning.

1. Compute a MinHash signature for every text and collapse identical texts into one node.
2. Assign nodes to LSH buckets by signature band. Nodes that share a bucket are candidate pairs.
3. Pack nodes that are close in the bucket graph into blocks of bounded size. Two blocks that share
   a bucket form a tile. Candidate pairs are never materialised as rows: each pair belongs to
   exactly one tile, and an arbitrarily large group is spread across many tasks.
4. Within each tile, compare candidate signatures incrementally and prune a pair as soon as it is
   unlikely to reach the threshold.
5. Fetch texts for the remaining candidates only and verify them exactly. Each tile emits one row
   per node, with its link count and a spanning forest edge. Union-find merges these into clusters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import save_step
from abiloom.common.task_files import group_sorted_batches
from abiloom.llm import minhash
from abiloom.llm.texts import null_safe_join_key, map_texts, text_or_empty
from abiloom.llm.union_find import find_roots, union_find
from abiloom.operators.graphs import find_component_roots

_IDENTITY_COLUMNS = ["id_key", "digest"]
# Minimum size counted per text, which bounds the number of texts in a block.
_MIN_TEXT_BYTES = 4 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH tuning parameters for the self-join.

    Texts are lowercased and split on whitespace. Two texts are linked if the Jaccard similarity of
    their sets of ``shingle_words``-word shingles is at least ``threshold``. A shorter text forms a
    single shingle. There are no false positives. With the defaults, the false negative rate is
    below one in a million at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows_per_band: int = 6
    tolerance: float = 1e-7
    block_bytes: int = 2 << 20


def similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link similar documents and cluster them by connected component.

    Returns one row per input row: ``doc_id``, ``class_id`` (the minimum id in the cluster),
    ``n_links`` (the number of other similar rows, including exact duplicates) and ``class_size``.

    Texts with no words all match each other. Repeated rows count as exact duplicates. Rows with a
    null id are included, but ``class_id`` is null only if the cluster has no other id. Empty input
    produces empty output.
    """
    sketches, clusters = _cluster_documents(docs, similarity)
    clustered = sketches.select("doc_id", "digest").join(clusters, "digest", "left")
    return clustered.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each ``similar_documents`` cluster, with all columns."""
    _, clusters = _cluster_documents(docs, similarity)
    canonical_key = when(col("leads"), null_safe_join_key("class_id")).alias("stays")
    cluster_lookup = Lookup(
        clusters.select("digest", "class_size", canonical_key), ["digest"]
    )
    rows = cluster_lookup.join(
        docs.select(struct("*").alias("row"), *_build_identity_columns())
    )
    canonical_rows = rows.filter("id_key = stays").dropDuplicates(["digest"])
    return (
        rows.filter(isnull("class_size"))
        .select("row.*")
        .union(canonical_rows.select("row.*"))
    )


def _build_identity_columns() -> list[Column]:
    digest = unhex(sha2(text_or_empty(), 256))
    return [null_safe_join_key("doc_id").alias("id_key"), digest.alias("digest")]


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest`` and sketch, and a row per distinct text in a multi-row cluster."""
    n_hashes = similarity.bands * similarity.rows_per_band
    signature_fn = partial(
        minhash.signatures, n=similarity.shingle_words, n_hashes=n_hashes
    )
    sketches = save_step(
        docs.select(
            "doc_id",
            *_build_identity_columns(),
            greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("bytes"),
            map_texts("text", signature_fn, "binary").alias("signature"),
        )
    )
    nodes = save_step(
        sketches.groupBy("digest", "bytes", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    schedule = minhash.min_match_schedule(
        similarity.threshold, similarity.tolerance, n_hashes
    )
    candidates = _apply_per_tile(
        _assign_tiles(nodes, similarity),
        partial(_prune_tile, rows_per_band=similarity.rows_per_band, looks=schedule),
        "tile string, node long, partners binary",
    )
    links = _apply_per_tile(
        candidates.join(
            _fetch_texts(docs, nodes.join(candidates, "node", "semi")), "node"
        ),
        partial(_verify_tile, similarity=similarity),
        "node long, root long, n_links long",
    )
    return sketches, _build_clusters(nodes, links)


def _assign_tiles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each node that has candidates to every tile containing its block."""
    band_width = similarity.rows_per_band
    bands = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_width + 1, band_width)
    )
    node_buckets = nodes.select("node", "signature", bands).select(
        "node", bucket.alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("home"), count("*").alias("size")
    )
    shared_buckets = Lookup(buckets.filter("size > 1").drop("size"), ["bucket"])
    members = save_step(shared_buckets.join(node_buckets, "inner"))
    node_blocks = save_step(_assign_blocks(members, nodes, similarity.block_bytes))
    bucket_blocks = (
        members.join(node_blocks, "node").select("bucket", "block").distinct()
    )
    block_pairs = (
        bucket_blocks.join(bucket_blocks.toDF("bucket", "other"), "bucket")
        .drop("bucket")
        .distinct()
    )
    tile = concat_ws(":", least("block", "other"), greatest("block", "other"))
    return node_blocks.join(block_pairs, "block").select(
        tile.alias("tile"), "node", "block", "signature"
    )


def _assign_blocks(members: DataFrame, nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each bucket member a ``block`` so that few blocks share buckets with it.

    Nodes are grouped by ``home``, the minimum node id across their buckets. Groups are in turn
    partitioned by ``street``, the minimum ``home`` they share a bucket with. A common passage
    creates many small groups that all share buckets, so the groups in each ``street`` get
    contiguous byte ranges before being split into blocks.
    """
    node_groups = members.groupBy("node").agg(F.min("home").alias("home"))
    bucket_groups = members.drop("home").join(node_groups, "node")
    neighbours = bucket_groups.join(
        bucket_groups.groupBy("bucket").agg(F.min("home").alias("street")), "bucket"
    )
    grouped_nodes = node_groups.join(nodes, "node")
    end_offset = F.sum("length").over(Window.partitionBy("street").orderBy("home"))
    group_ranges = (
        neighbours.groupBy("home")
        .agg(F.min("street").alias("street"))
        .join(grouped_nodes.groupBy("home").agg(F.sum("bytes").alias("length")), "home")
        .withColumn("start", end_offset - col("length"))
    )
    block_expr = f"xxhash64(street, (start + pmod(xxhash64(node), length)) DIV {block_bytes}) AS block"
    return grouped_nodes.join(group_ranges, "home").selectExpr(
        "node", "signature", block_expr
    )


def _fetch_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up each node's text from one of its rows in ``docs``."""
    node_keys = nodes.select(
        null_safe_join_key("doc_id").alias("id_key"), "digest", "node", "copies"
    )
    rows = docs.select(
        *_build_identity_columns(), make_valid_utf8(text_or_empty()).alias("text")
    )
    matched = Lookup(node_keys, _IDENTITY_COLUMNS).join(rows, "inner")
    return matched.select("node", "copies", "text").dropDuplicates(["node"])


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile's rows, sorted by node, and materialise the result."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile in group_sorted_batches(batches, "tile"):
            yield from func(pa.Table.from_batches(tile)).to_batches()

    # Fix the partition count to prevent AQE coalescing: small partitions can be CPU-heavy here.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = df.repartition(n_partitions, "tile").sortWithinPartitions("tile", "node")
    return save_step(tiles.mapInArrow(process_partition, schema))


def _prune_tile(
    tile: pa.Table, rows_per_band: int, looks: list[tuple[int, int]]
) -> pa.Table:
    """Return the nodes in pairs that pass pruning, with ``partners`` as a bitmap over those nodes."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    candidates = minhash.has_matching_band(
        signatures[left], signatures[right], rows_per_band
    )
    left_idx, right_idx = np.nonzero(
        np.triu(candidates, 1) if left[0] == right[0] else candidates
    )
    pairs = minhash.prune_candidates(
        signatures, np.column_stack([left[left_idx], right[right_idx]]), looks
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[pairs[:, 0], pairs[:, 1]] = True
    has_candidate = adjacency.any(axis=0) | adjacency.any(axis=1)
    bitmaps = np.packbits(adjacency[has_candidate][:, has_candidate], axis=1)
    partners = pa.array([row.tobytes() for row in bitmaps], pa.binary())
    return (
        tile.select(["tile", "node"])
        .filter(has_candidate)
        .append_column("partners", partners)
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the nodes with a verified link, with their link count and minimum connected node."""
    bitmaps = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    pairs = np.argwhere(np.unpackbits(bitmaps, axis=1))
    jaccard = minhash.jaccard_similarities(
        tile["text"].combine_chunks(), similarity.shingle_words, pairs
    )
    pairs = pairs[jaccard >= similarity.threshold]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(
        pairs.ravel(), copies[pairs[:, ::-1]].ravel(), len(tile)
    ).astype(np.int64)
    roots = nodes[find_component_roots(pairs[:, 0], pairs[:, 1], len(tile))]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    roots = union_find(links.selectExpr("node AS one", "root AS other"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = nodes.join(link_counts, "node", "left").select(
        "digest",
        "doc_id",
        "copies",
        col("node").alias("root"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    members = save_step(find_roots(members.filter("n_links > 0"), "root", roots))
    clusters = members.groupBy("root").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    return members.join(clusters, "root").select(
        "digest",
        col("leader.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (col("digest") == col("leader.digest")).alias("leads"),
    )
