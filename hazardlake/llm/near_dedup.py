"""Near-duplicate detection using LSH on min-max signatures, with every match verified on the full shingle sets.

Candidate pairs are never materialized as rows, and no task holds more than two blocks of documents at a time:

1. Documents with identical shingle sets are collapsed into one node, so many copies cost the same as one document.
2. Nodes that share a band key are candidates. The best-connected node for each key is its hub, and all keys of a
   hub and its neighbouring hubs form one candidate group. Each text is therefore shuffled about once, regardless of
   how many bands it shares.
3. Each group is hash-partitioned into blocks, and a task compares a block's members with each other and with the
   hub. This resolves single-block groups, as well as large groups whose members all match the hub.
4. Unresolved members of multi-block groups are rekeyed by the shingles that distinguish them from the rest (prefix
   filtering), which separates documents that only share a passage. This repeats as long as it halves the work.
5. The remaining groups are compared block by block, skipping blocks already known to be connected. Group sizes
   are not capped, so no candidate match is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazardlake.functions.columns import union_all
from hazardlake.llm.batches import map_texts, chunk_by_size, iter_texts
from hazardlake.llm.corpus import apply_dedup_decisions, text_hash
from hazardlake.llm.minmax import MinMaxHasher, hash_shingles
from hazardlake.operators.components import connected_components
from hazardlake.operators.dedup import top_n_per_key
from hazardlake.operators.lookups import broadcast_if_small, skew_safe
from hazardlake.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two documents match if their shingles' Jaccard similarity is at least `percent`.

    LSH misses a pair exactly at the threshold with probability `miss_rate`, and more similar pairs far less often.
    A block holds about `block_documents` documents or `block_shingles` shingles, whichever is reached first.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_documents: int = 256
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.block_documents, self.block_shingles) < 1
        ):
            raise ValueError(
                "percent must be in 1..100, and shingles and blocks must not be empty"
            )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

_TYPICAL_TEXTS = 8
_SKETCH_SCHEMA = "struct<n_shingles: bigint, set_digest: binary, keys: array<bigint>>"
_VERIFICATION_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "n_shingles": pa.int64(),
        "root": pa.int64(),
        "keys": pa.list_(pa.int64()),
    }
)


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in the component),
    `kept` (whether `doc_id` equals `component_id`) and `text_hash`. Texts are compared in full, without truncation.

    Null or blank texts match nothing. Neither do rows with a null `doc_id`, which get a null component and are kept.
    Rows with the same `doc_id` are treated as one document that can match through any of its texts. Other columns
    are ignored, and empty input returns no rows.
    """
    hasher = MinMaxHasher(likeness.percent / 100, likeness.miss_rate)
    sketch = map_texts(
        lambda text: hasher.sketch(hash_shingles(text, likeness.shingle_words)),
        F.col("text"),
        _SKETCH_SCHEMA,
    )
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketched = documents.select(
        "doc_id", text_hash(documents).alias("text_hash"), sketch.alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "text_hash", "sketch.*"))
    nodes = (
        sketches.dropna(subset=["doc_id", "set_digest"])
        .groupBy("set_digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"))
    )

    digest_labels = _with_component_labels(
        nodes, _find_components(nodes, documents, likeness)
    ).select("set_digest", "label")
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("label", "doc_id"))
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return sketches.join(skew_safe(digest_labels), "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one row, with all columns, for the smallest `doc_id` in each `find_near_duplicates` component."""
    return apply_dedup_decisions(documents, find_near_duplicates(documents, likeness))


def _find_components(
    nodes: DataFrame, documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` that has at least one verified match."""
    groups = _build_candidate_groups(
        nodes.withColumn("label", F.col("node")), merge_neighbours=True
    )
    candidates = broadcast_if_small(groups.select("node"))
    texts = materialize(
        documents.toDF("node", "text").join(candidates, "node", "left_semi").distinct()
    )
    results = _check(groups, texts, likeness, exhaustive=False)
    components = connected_components(_to_edges(results))
    while not (unresolved := results.where(F.isnotnull("keys"))).isEmpty():
        previous_groups = groups
        groups = _build_candidate_groups(
            _with_component_labels(unresolved, components), merge_neighbours=False
        )
        results = _check(
            groups,
            texts,
            likeness,
            exhaustive=2 * groups.count() > previous_groups.count(),
        )
        components = connected_components(_to_edges(results).union(components))
    return components


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Set `label` to each node's component, or its own id if it has none. Nodes with the same label are connected."""
    return nodes.join(components, "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )


def _to_edges(results: DataFrame) -> DataFrame:
    return results.where(F.col("node") != F.col("root")).select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )


def _build_candidate_groups(nodes: DataFrame, merge_neighbours: bool) -> DataFrame:
    """Group nodes by hub so that any two with a common key and different labels share at least one group.

    `settled` marks the hub and the members already known to be connected to it. Use `merge_neighbours` when buckets
    overlap heavily, as LSH bands do: each hub is then replaced by the best-connected hub it shares a key with.
    """
    postings = nodes.select(
        "node", "n_shingles", "label", F.explode("keys").alias("key")
    )
    buckets = postings.groupBy("key").agg(
        F.count("*").alias("size"), (F.min("label") < F.max("label")).alias("mixed")
    )
    candidates = materialize(
        postings.join(skew_safe(buckets.where("mixed").drop("mixed")), "key")
    )

    scored = candidates.withColumn(
        "reach", F.sum("size").over(Window.partitionBy("node"))
    )
    member = F.struct("node", "n_shingles", "label")
    hubs = scored.groupBy("key").agg(
        F.max(F.struct("reach", member.alias("member"))).alias("hub")
    )
    assignments = (
        candidates.join(skew_safe(hubs), "key")
        .select("hub", member.alias("member"))
        .distinct()
    )
    if merge_neighbours:
        best_hubs = assignments.groupBy(F.col("member.node").alias("lesser")).agg(
            F.max("hub").alias("greater")
        )
        assignments = assignments.join(
            skew_safe(best_hubs), F.col("hub.member.node") == F.col("lesser")
        ).withColumn("hub", F.col("greater"))
    members = assignments.select(
        F.col("hub.member").alias("hub"), F.inline(F.array("member", "hub.member"))
    )
    hub_columns = {
        "hub": F.col("hub.node"),
        "settled": F.col("label") == F.col("hub.label"),
    }
    return materialize(members.withColumns(hub_columns).distinct())


def _check(
    circles: DataFrame, texts: DataFrame, likeness: SimilarityConfig, exhaustive: bool
) -> DataFrame:
    """Verify matches within the candidate groups in `circles`, one tile (pair of blocks) at a time.

    Each open (unresolved) block is paired with each of its group's settled blocks and, if `exhaustive`, with the
    other open blocks. Otherwise, groups with several open blocks emit new `keys`. To identify such a group's common
    shingles, a sample of its texts is concatenated into one extra, unlabelled row for the hub.
    """
    block_fraction = F.greatest(
        F.col("n_shingles") / likeness.block_shingles,
        F.lit(1 / likeness.block_documents),
    )
    block_fraction = F.least(block_fraction, F.lit(1)).cast("decimal(10, 9)")
    is_settled = F.col("settled")
    group_sizes = circles.groupBy("hub").agg(
        F.ceil(F.sum(F.when(~is_settled, block_fraction)))
        .cast("int")
        .alias("open_blocks"),
        F.ceil(F.sum(F.when(is_settled, block_fraction)))
        .cast("int")
        .alias("settled_blocks"),
        F.min("n_shingles").alias("shortest"),
    )
    # Open blocks are numbered from 0 up and settled blocks from -1 down.
    member_hash = F.xxhash64("hub", "node")
    block_id = F.when(is_settled, -1 - F.pmod(member_hash, "settled_blocks")).otherwise(
        F.pmod(member_hash, "open_blocks")
    )
    last_open_block = F.col("open_blocks") - 1
    partner_blocks = F.when(
        is_settled, F.sequence(F.lit(0), last_open_block)
    ).otherwise(
        F.sequence(
            -F.col("settled_blocks"), last_open_block if exhaustive else F.lit(-1)
        )
    )
    members = circles.join(skew_safe(group_sizes), "hub")
    sampled_members = top_n_per_key(
        members.where(F.lit(not exhaustive) & (last_open_block > 0)),
        ["hub"],
        [member_hash],
        _TYPICAL_TEXTS,
        "rank",
    )
    sample_texts = (
        sampled_members.join(texts, "node")
        .groupBy(group_sizes.columns)
        .agg(
            F.col("hub").alias("node"),
            F.lit(True).alias("settled"),
            F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"),
        )
    )
    tiles = (
        union_all([members.join(texts, "node"), sample_texts])
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(partner_blocks))
        .where(F.col("partner") != F.col("block"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("hub", "low", "high", "node", "label", "shortest", "text")
    )
    partitioned = tiles.repartition("hub", "low", "high").sortWithinPartitions(
        "hub", "low", "high"
    )
    return materialize(
        partitioned.mapInArrow(
            partial(_verify_tiles, likeness), from_arrow_schema(_VERIFICATION_SCHEMA)
        )
    )


def _verify_tiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        member | {"shingles": hash_shingles(text, likeness.shingle_words)}
        for batch in batches
        for member, text in zip(
            batch.drop_columns("text").to_pylist(),
            iter_texts(batch["text"]),
            strict=True,
        )
    )
    tiles = groupby(
        (member for member in members if len(member["shingles"])),
        itemgetter("hub", "low", "high"),
    )
    results = (
        result
        for _, tile in tiles
        for result in _verify_tile(list(tile), likeness.percent)
    )
    for chunk in chunk_by_size(results, itemgetter("n_shingles")):
        yield pa.RecordBatch.from_pylist(chunk, _VERIFICATION_SCHEMA)


def _verify_tile(rows: list[dict], percent: int) -> Iterator[dict]:
    common_shingles = next(
        (row["shingles"] for row in rows if row["label"] is None), None
    )
    members = [row for row in rows if row["label"] is not None]
    shingle_sets = [member["shingles"] for member in members]
    roots = _merge_similar_labels(
        shingle_sets, np.array([member["label"] for member in members]), percent
    )
    for member, shingles, root in zip(members, shingle_sets, roots, strict=True):
        result = {"node": member["node"], "n_shingles": len(shingles), "root": root}
        if common_shingles is not None:
            yield result | {
                "keys": _prefix_filter_keys(
                    shingles, common_shingles, member["shortest"], percent
                )
                ^ member["hub"]
            }
        elif root != member["label"]:
            yield result


def _merge_similar_labels(
    shingle_sets: list[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Relabel sets connected by equal labels or a Jaccard similarity of at least `percent` with their minimum label."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_counts = np.add.reduceat(doc_freqs[shingle_ids] > 1, starts, dtype=np.int64)
    mask = np.zeros(len(doc_freqs), bool)
    for i in np.flatnonzero(100 * shared_counts >= percent * sizes):
        remaining = slice(i + 1, None)
        if (labels[remaining] == labels[i]).all():
            continue
        current_ids = shingle_ids[starts[i] : ends[i]]
        mask[current_ids] = True
        overlaps = np.add.reduceat(
            mask[shingle_ids[ends[i] :]], starts[remaining] - ends[i], dtype=np.int64
        )
        mask[current_ids] = False
        is_match = 100 * overlaps >= percent * (sizes[i] + sizes[remaining] - overlaps)
        labels_to_merge = np.append(labels[remaining][is_match], labels[i])
        labels = np.where(
            np.isin(labels, labels_to_merge), labels_to_merge.min(), labels
        )
    return labels


def _prefix_filter_keys(
    shingles: np.ndarray, common_shingles: np.ndarray, min_set_size: int, percent: int
) -> np.ndarray:
    """Return prefix-filter keys such that any two matching sets in a candidate group share at least one.

    All sets have the same sort order, so if a matching set can lack at most k of this set's shingles, their first
    shared rare shingle is among the first k + 1. A set that could match on `common_shingles` alone also gets key 0.
    `min_set_size` is the size of the smallest set in the group.
    """
    rare_shingles = shingles[
        ~np.isin(shingles, common_shingles, assume_unique=True)
    ].view(np.int64)
    keys = rare_shingles[: len(shingles) * (100 - percent) // 100 + 1]
    min_union_size = max(len(shingles), min_set_size + len(rare_shingles))
    return (
        np.append(keys, 0)
        if 100 * (len(shingles) - len(rare_shingles)) >= percent * min_union_size
        else keys
    )
