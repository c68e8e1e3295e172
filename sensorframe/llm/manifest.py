"""Merkle manifest of a corpus: a root hash that commits to every document, with per-document inclusion proofs.

Each source has a Merkle tree over its document digests, ordered by document id. The roots of these trees (subroots)
are the leaves of a top-level tree. Each internal node is the SHA-256 of its children's hex-encoded digests.

Each tree is stored as an append-only log in postorder, so a node immediately follows its last child. A node's
position is derived from the sizes of the complete subtrees before it, so the log needs no pointers. Aligned blocks
of leaves can therefore be built into log segments in parallel, and the block roots are the input of the next tier.
A proof is assembled by reading the sibling positions from one segment per tier.

Text is hashed map-side. Only digests are shuffled, and no task holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.operators.series import split_series
from sensorframe.operators.skew import quote_identifier, skew_join
from sensorframe.storage import enable_checkpoints, create_scratch_folder

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# Tree levels built per block, which gives a block size of 3^6 = 729 nodes.
BLOCK_LEVELS = 6
DIGEST_BYTES = 32
# Approximate number of nodes per Arrow batch emitted by a task.
NODES_PER_BATCH = 4096

LEAF_SCHEMA = (
    "tree STRING, node_no BIGINT, n_leaves BIGINT, digest BINARY, doc_id BIGINT"
)
SUBROOT_SCHEMA = "tree STRING, node_no BIGINT, n_leaves BIGINT, digest BINARY, source_tree STRING, top_tier INT"
SEGMENT_SCHEMA = (
    "tree STRING, block BIGINT, n_leaves BIGINT, positions ARRAY<BIGINT>, nodes BINARY"
)
SEGMENT_KEYS = ["tree", "block"]
# One step per level, from leaf to root: the concatenated sibling digests to the left and right of the path.
PROOF_SCHEMA = "ARRAY<STRUCT<left: STRING, right: STRING>>"
PROOF_STEP_TYPE = pa.struct([("left", pa.string()), ("right", pa.string())])


def corpus_manifest(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the manifest of `documents` to `manifest` and return each source with its subroot and the root."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return write_manifest(documents, f"{output_dir}/manifest").sources()


def corpus_audit(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Verify `documents` against the existing `manifest` and return each document's inclusion proof."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return audit_documents(documents, Manifest.open(spark, f"{output_dir}/manifest"))


def corpus_changes(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Return the `documents` that were added, removed or altered since the `manifest` was written."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    baseline = Manifest.open(spark, f"{output_dir}/manifest")
    path = f"{create_scratch_folder(spark)}/manifest"
    return diff_manifests(
        baseline,
        write_manifest(
            documents, path, baseline.fields, baseline.arity, baseline.block_levels
        ),
    )


@dataclass(frozen=True)
class Manifest:
    """Header metadata and table access for a stored manifest. `root` is None for an empty corpus."""

    spark: SparkSession
    path: str
    fields: Sequence[str]
    arity: int
    block_levels: int
    source_tiers: int = 1
    root_tiers: int = 1
    root: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the manifest at `path`. The header is written last, so an incomplete manifest cannot be opened."""
        return cls(spark, path, **spark.read.parquet(f"{path}/header").first().asDict())

    @property
    def block_nodes(self) -> int:
        """Maximum number of input nodes per block."""
        return self.arity**self.block_levels

    def table(self, name: str, schema: str) -> DataFrame:
        """Read one of the manifest's tables with the given schema."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def sources(self) -> DataFrame:
        """Return each `source` with its `subroot` and the `root`. Comparing subroots shows which sources differ."""
        return self.table("subroots", SUBROOT_SCHEMA).select(
            _source_from_tree("source_tree"),
            _to_hex("digest").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
        )


def leaf_digest(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Return the hex SHA-256 digest of a row. Each field is encoded as `<byte length>:<text>`, or `-` if null."""
    string_cols = [F.col(quote_identifier(name)).cast("string") for name in fields]
    encoded_cols = [
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in string_cols
    ]
    return F.sha2(F.concat(*encoded_cols), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a hex leaf digest and its proof. Verification requires no other input."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def postorder_position(
    level: int, node_no: np.ndarray, n_leaves: int, arity: int
) -> np.ndarray:
    """Return the positions in a tree's postorder log of the given nodes at `level`.

    The base-`arity` digits of a leaf's index count the complete subtrees of each height that precede it, and a node
    is stored `level` positions after its last leaf.
    """
    last_leaf = np.minimum((node_no + 1) * arity**level, n_leaves) - 1
    position = np.full_like(last_leaf, level)
    subtree_size = 1
    while last_leaf.any():
        last_leaf, n_subtrees = np.divmod(last_leaf, arity)
        position += n_subtrees * subtree_size
        subtree_size = arity * subtree_size + 1
    return position


# Manifest construction


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = HASHED_FIELDS,
    arity: int = ARITY,
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Write a manifest over `fields` to the new directory `path`. Documents must have a `doc_id` and a `source`.

    Each group of `arity` consecutive nodes gets a parent, as does a partial group at the end of a level, until one
    node remains. Subroots are sorted by source in byte order. Null is a valid source and id, and sorts first. Every
    row becomes a leaf, including duplicates, and rows with the same id are ordered by digest. Other columns are
    ignored.
    """
    if arity < 2 or block_levels < 1:
        raise ValueError(
            "A node needs room for two children, and a builder at least one level."
        )
    manifest = Manifest(documents.sparkSession, path, list(fields), arity, block_levels)

    tree_key = F.coalesce(F.concat(F.lit("/"), "source"), F.lit("")).alias("tree")
    leaves = documents.select(
        tree_key,
        F.col("doc_id").cast("long"),
        F.unhex(leaf_digest(fields)).alias("digest"),
    )
    subroots, source_tiers = _write_trees(
        manifest, leaves, ["doc_id", "digest"], "leaves", "source_log"
    )

    subroots = subroots.withColumnRenamed("tree", "source_tree").withColumn(
        "tree", F.lit("")
    )
    roots, root_tiers = _write_trees(
        manifest, subroots, ["source_tree"], "subroots", "root_log"
    )

    root = roots.agg(F.max(_to_hex("digest"))).first()[0]
    manifest = replace(
        manifest, source_tiers=source_tiers, root_tiers=root_tiers, root=root
    )
    header_fields = ("fields", "arity", "block_levels", "source_tiers", "root_tiers")
    header = [F.lit(getattr(manifest, name)).alias(name) for name in header_fields]
    manifest.spark.range(1).select(
        *header, F.lit(root).cast("string").alias("root")
    ).write.parquet(f"{path}/header")
    return manifest


def _write_trees(
    manifest: Manifest,
    leaves: DataFrame,
    order_by: list[str],
    index_table: str,
    log_table: str,
) -> tuple[DataFrame, int]:
    """Write the leaf index and postorder log of each `tree`. Return the roots and the number of tiers."""
    enable_checkpoints(manifest.spark)
    indexed_leaves = split_series(
        leaves.checkpoint(), ["tree"], order_by, uncut_rows=NODES_PER_BATCH
    ).select(
        *leaves.columns,
        F.col("pos").alias("node_no"),
        F.col("length").alias("n_leaves"),
    )
    indexed_leaves.write.parquet(f"{manifest.path}/{index_table}")
    nodes = manifest.table(index_table, indexed_leaves.schema)
    n_tiers = max(
        _tree_height(
            nodes.agg(F.max("n_leaves")).first()[0] or 0, manifest.block_nodes
        ),
        1,
    )

    roots = []
    for tier in range(n_tiers):
        _build_segments(manifest, nodes, tier).write.parquet(
            f"{manifest.path}/{log_table}/tier={tier}"
        )
        block_roots = manifest.table(f"{log_table}/tier={tier}", SEGMENT_SCHEMA).select(
            "tree",
            F.col("block").alias("node_no"),
            "n_leaves",
            F.substring("nodes", -DIGEST_BYTES, DIGEST_BYTES).alias("digest"),
        )
        is_root = F.col("n_leaves") <= manifest.block_nodes ** (tier + 1)
        roots.append(
            block_roots.where(is_root).select(
                "tree", "digest", F.lit(tier).alias("top_tier")
            )
        )
        nodes = block_roots.where(~is_root)
    return reduce(DataFrame.union, roots), n_tiers


def _build_segments(manifest: Manifest, nodes: DataFrame, tier: int) -> DataFrame:
    """Build one log segment per aligned block, containing the block's nodes and their ancestors in postorder."""
    arity = manifest.arity
    block_levels = manifest.block_levels
    block_nodes = manifest.block_nodes
    base_level = tier * block_levels
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def build_segment(block: dict) -> dict:
        digests = block["digests"]
        node_indices = block["block"] * block_nodes + np.arange(len(digests))
        pending_by_level = [
            []
            for _ in range(
                min(_tree_height(block["n_leaves"], arity) - base_level, block_levels)
            )
        ]
        positions, log = [], []
        for i, position in enumerate(
            postorder_position(
                base_level, node_indices, block["n_leaves"], arity
            ).tolist()
        ):
            log.append(digests[i])
            positions.append(position)
            for siblings in pending_by_level:
                siblings.append(log[-1])
                if len(siblings) < arity and i < len(digests) - 1:
                    break
                log.append(hashlib.sha256(b"".join(siblings).hex().encode()).digest())
                positions.append(positions[-1] + 1)
                siblings.clear()
        return block | {"positions": positions, "nodes": b"".join(log)}

    def build_segment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_bounded_batches(batches, "digests"):
            yield pa.RecordBatch.from_pylist(
                [build_segment(block) for block in batch.to_pylist()], schema
            )

    return (
        nodes.groupBy("tree", _block_index("node_no", manifest), "n_leaves")
        .agg(
            F.sort_array(F.collect_list(F.struct("node_no", "digest")))["digest"].alias(
                "digests"
            )
        )
        .mapInArrow(build_segment_batches, SEGMENT_SCHEMA)
    )


# Inclusion proofs


def audit_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a corpus, or a subset of it, against its manifest. Return one row per document, with its `doc_id`.

    `leaf`, `subroot`, `root` and `proof` come from the manifest. `folded_root` is the root recomputed from the
    current row and that proof, and `verified` is true if it equals `root`.

    Each row is matched to the first leaf with the same digest, falling back to the first with the same id, so
    duplicate rows get identical results. A row whose id is not in the manifest is unverified and has no leaf or proof.
    """
    enable_checkpoints(manifest.spark)
    leaf_index = manifest.table("leaves", LEAF_SCHEMA)
    first_location = F.min(F.struct("tree", "node_no"))
    by_id = leaf_index.groupBy(F.struct("doc_id").alias("id")).agg(
        first_location.alias("by_id")
    )
    by_digest = leaf_index.groupBy("digest").agg(first_location.alias("by_digest"))

    doc_digests = documents.select(
        F.col("doc_id").cast("long"),
        F.unhex(leaf_digest(manifest.fields)).alias("digest"),
    )
    doc_locations = (
        doc_digests.join(by_digest.hint("merge"), "digest", "left")
        .join(by_id.hint("merge"), F.struct("doc_id") == F.col("id"), "left")
        .select("doc_id", "digest", F.inline(F.array(F.coalesce("by_digest", "by_id"))))
        .select(
            "*",
            _block_index("node_no", manifest),
            F.monotonically_increasing_id().alias("row_no"),
        )
        .checkpoint()
    )

    # Duplicate rows can skew a block. Salt such blocks and join the segment to each salt bucket.
    matched = doc_locations.where(F.col("tree").isNotNull())
    salt_counts = matched.groupBy(*SEGMENT_KEYS).agg(
        F.ceil(F.count("*") / manifest.block_nodes).alias("shares")
    )
    proof_requests = (
        skew_join(matched, salt_counts.where(F.col("shares") > 1), SEGMENT_KEYS, "left")
        .groupBy(*SEGMENT_KEYS, F.pmod(F.xxhash64("row_no"), "shares").alias("share"))
        .agg(F.collect_list(F.struct("node_no", "doc_id", "digest")).alias("wanted"))
        .drop("share")
    )
    segments = _load_leaf_segments(manifest).join(
        proof_requests.hint("merge"), SEGMENT_KEYS
    )
    proofs = _extract_proofs(manifest, segments, 0)

    unmatched = doc_locations.where(F.col("tree").isNull()).select("doc_id", "digest")
    return (
        proofs.unionByName(unmatched, allowMissingColumns=True)
        .select(
            "doc_id",
            F.col("node").alias("leaf"),
            "subroot",
            F.lit(manifest.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(_to_hex("digest"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )
    )


def _load_leaf_segments(manifest: Manifest) -> DataFrame:
    """Load the leaf-tier segments, each with its `subroot` and the proof of its block root in `above`.

    Proofs are propagated top-down by tier, so a node near the root is read once rather than once per descendant leaf.
    """
    block_offsets = F.sequence(F.lit(0), F.lit(manifest.block_nodes - 1))

    def extract_all_proofs(segments: DataFrame, tier: int) -> DataFrame:
        node_indices = F.transform(
            block_offsets, lambda offset: F.col("block") * manifest.block_nodes + offset
        )
        valid_indices = F.filter(
            node_indices,
            lambda index: index * manifest.block_nodes**tier < F.col("n_leaves"),
        )
        requested_nodes = F.transform(
            valid_indices, lambda index: F.struct(index.alias("node_no"))
        )
        return _extract_proofs(
            manifest, segments.withColumn("wanted", requested_nodes), tier
        )

    def propagate_proofs(
        log_table: str, n_tiers: int, tree_roots: DataFrame
    ) -> DataFrame:
        segments = None
        for tier in reversed(range(n_tiers)):
            parents = tree_roots.where(F.col("top_tier") == tier).select(
                "tree", F.lit(0).cast("long"), "subroot", "proof"
            )
            if segments is not None:
                proofs = extract_all_proofs(segments, tier + 1)
                parents = parents.union(
                    proofs.select("tree", "node_no", "subroot", "proof")
                )
            parents = parents.toDF(*SEGMENT_KEYS, "subroot", "above")
            segments = manifest.table(f"{log_table}/tier={tier}", SEGMENT_SCHEMA).join(
                parents.hint("merge"), SEGMENT_KEYS
            )
        return segments

    root = manifest.table(
        f"root_log/tier={manifest.root_tiers - 1}", SEGMENT_SCHEMA
    ).select(
        "tree",
        F.lit(manifest.root_tiers - 1).alias("top_tier"),
        F.lit("").alias("subroot"),
        F.array().cast(PROOF_SCHEMA).alias("proof"),
    )
    subroots = (
        extract_all_proofs(propagate_proofs("root_log", manifest.root_tiers, root), 0)
        .join(manifest.table("subroots", SUBROOT_SCHEMA).hint("merge"), "node_no")
        .select(
            F.col("source_tree").alias("tree"),
            "top_tier",
            F.col("node").alias("subroot"),
            "proof",
        )
        .checkpoint()
    )
    return propagate_proofs("source_log", manifest.source_tiers, subroots)


def _extract_proofs(manifest: Manifest, segments: DataFrame, tier: int) -> DataFrame:
    """Return one row per base-level node in each segment's `wanted` list, with its `node` digest and full `proof`."""
    arity = manifest.arity
    block_levels = manifest.block_levels
    block_nodes = manifest.block_nodes
    base_level = tier * block_levels
    passthrough_cols = ["tree", "subroot", "above", "wanted"]

    def extract_segment_proofs(segment: dict, requested: np.ndarray) -> pa.StructArray:
        n_leaves = segment["n_leaves"]
        positions = np.array(segment["positions"])
        log = segment["nodes"].hex(" ", DIGEST_BYTES).split()

        def read_level(level: int) -> list[str]:
            width = block_nodes // arity**level
            n_nodes = -(-n_leaves // arity ** (base_level + level))
            node_indices = np.arange(
                segment["block"] * width, min((segment["block"] + 1) * width, n_nodes)
            )
            log_indices = np.searchsorted(
                positions,
                postorder_position(base_level + level, node_indices, n_leaves, arity),
            )
            return [log[i] for i in log_indices.tolist()]

        requested = requested % block_nodes
        n_levels = min(_tree_height(n_leaves, arity) - base_level, block_levels)
        steps = []
        step_indices = np.empty((len(requested), n_levels), np.int64)
        for level in range(n_levels):
            nodes = read_level(level)
            step_indices[:, level] = len(steps) + requested // arity**level
            for i in range(len(nodes)):
                group_start = i - i % arity
                steps.append(
                    (
                        "".join(nodes[group_start:i]),
                        "".join(nodes[i + 1 : group_start + arity]),
                    )
                )
        offsets = np.arange(len(requested) + 1) * n_levels
        local_proofs = pa.ListArray.from_arrays(
            offsets, pa.array(steps, PROOF_STEP_TYPE).take(step_indices.ravel())
        )
        return pa.StructArray.from_arrays(
            [pa.array(read_level(0)).take(requested), local_proofs], ["node", "below"]
        )

    def extract_proof_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_bounded_batches(batches, "wanted"):
            node_indices = [
                requested.values.field("node_no").to_numpy()
                for requested in batch["wanted"]
            ]
            proofs = pa.concat_arrays(
                list(
                    map(
                        extract_segment_proofs,
                        batch.drop_columns(passthrough_cols).to_pylist(),
                        node_indices,
                    )
                )
            )
            offsets = np.cumsum([0, *map(len, node_indices)])
            yield batch.select(passthrough_cols).append_column(
                "found", pa.ListArray.from_arrays(offsets, proofs)
            )

    result_schema = StructType.fromDDL(
        f"found ARRAY<STRUCT<node: STRING, below: {PROOF_SCHEMA}>>"
    )
    return (
        segments.mapInArrow(
            extract_proof_batches,
            StructType([*segments.select(passthrough_cols).schema, *result_schema]),
        )
        .select("tree", "subroot", "above", F.inline(F.arrays_zip("wanted", "found")))
        .select(
            "tree",
            "subroot",
            "wanted.*",
            "found.node",
            F.concat("found.below", "above").alias("proof"),
        )
    )


# Manifest comparison


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each `source` and `doc_id` that differs, with its `change`: 'added', 'removed' or 'altered'.

    Unlike an audit, this also detects deleted documents. No text is read, and only the leaves of sources whose
    subroots differ are shuffled. A moved document is reported as removed from one source and added to another, and
    a document whose duplicate count changed is reported as altered. Null is a valid source and id.
    """
    if (list(old.fields), old.arity) != (list(new.fields), new.arity):
        raise ValueError(
            "Manifests can be compared only if they have the same fields and the same arity."
        )
    subroots = old.table("subroots", SUBROOT_SCHEMA).union(
        new.table("subroots", SUBROOT_SCHEMA)
    )
    unmatched = (
        subroots.groupBy("source_tree", "digest").count().where(F.col("count") == 1)
    )
    changed_trees = unmatched.select(F.col("source_tree").alias("tree")).distinct()

    old_count = F.col("before")
    new_count = F.col("after")
    leaves = old.table("leaves", LEAF_SCHEMA).withColumn("is_new", F.lit(False))
    leaves = leaves.union(
        new.table("leaves", LEAF_SCHEMA).withColumn("is_new", F.lit(True))
    )
    change_type = F.when(F.sum(old_count) == 0, "added").when(
        F.sum(new_count) == 0, "removed"
    )
    return (
        skew_join(leaves, changed_trees, ["tree"], "left_semi")
        .groupBy("tree", "doc_id", "digest")
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        .groupBy("tree", "doc_id")
        .agg(
            change_type.when(F.bool_or(old_count != new_count), "altered").alias(
                "change"
            )
        )
        .dropna(subset="change")
        .select(_source_from_tree("tree"), "doc_id", "change")
    )


def _source_from_tree(tree_col: str) -> Column:
    return F.when(F.col(tree_col) != "", F.substr(tree_col, F.lit(2))).alias("source")


def _iter_bounded_batches(
    batches: Iterator[pa.RecordBatch], list_col: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice has about `NODES_PER_BATCH` elements in total in `list_col`."""
    for batch in batches:
        slice_ids = (
            np.cumsum(batch[list_col].value_lengths().to_numpy()) // NODES_PER_BATCH
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _tree_height(n_leaves: int, arity: int) -> int:
    """Return the number of levels above the leaves."""
    height = 0
    while arity**height < n_leaves:
        height += 1
    return height


def _block_index(node_col: str, manifest: Manifest) -> Column:
    return F.expr(f"{node_col} div {manifest.block_nodes}").alias("block")


def _to_hex(digest_col: str) -> Column:
    return F.lower(F.hex(digest_col))
