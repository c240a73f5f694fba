"""N-gram Jaccard self-join of documents by MinHash banding.

Equal texts are one node. A node's MinHash values are cut into bands; nodes meet where all
values of a band agree. The numbers of bands and rows are chosen for a target recall at the
threshold. Within each bucket all pairs are verified on their full n-gram sets, as matrix
products over blocks of nodes: no pair is ever a row, a large bucket is spread over many
tasks, and only counts of links and a spanning set of them leave a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.components import components
from ridgeline.llm.text import ALPHANUMERIC, blocks, mix, shingles, words
from ridgeline.session import ensure_checkpoint_dir

#: Nodes of a bucket, and about how many of their n-grams, that are compared at once with as
#: many others.
BLOCK = 256
BLOCK_GRAMS = 1 << 20
#: N-grams of a block that are compared at once.
COLUMNS = 4096


def banding(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the most rows that reach ``recall`` at ``threshold``.

    More rows let fewer unlike texts meet. A pair of similarity s meets with probability
    1 - (1 - s**rows)**bands.
    """
    for rows in range(most_hashes, 0, -1):
        agree = min(threshold**rows, 1 - 1e-12)
        bands = np.ceil(np.log(1 - recall) / np.log1p(-agree))
        if bands * rows <= most_hashes:
            return max(int(bands), 1), rows
    raise ValueError(f"{most_hashes} hashes cannot reach a recall of {recall} at {threshold}")


def near_duplicates(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """One row per document: ``id``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``n``-word runs is at
    least ``threshold`` (words in lower case, punctuation aside; a shorter text is one run).
    ``class_id`` is the smallest id of all documents that links connect; ``n_links`` counts
    the documents linked to this one, equal texts included. Texts without words, and null
    ones, have no links and are classes of their own. ``id`` must be a number; rows without
    id may have links, but name no class. Repeated rows count as equal texts.
    """
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("node"))
    found = _linked_texts(source, n, threshold, recall).select("node", "class_id", "n_links")
    return source.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_class(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: one of each class stays.

    Classes are those of ``near_duplicates``. The row with the smallest id stays, one without
    id only where no row of the class has one. Rows equal in id and text count as one
    document, also those without words; else texts without words all stay.
    """
    key = F.xxhash64(id, text).alias("key")
    rows = documents.select(F.struct("*").alias("row"), key)
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("node"), key)
    found = _linked_texts(source, n, threshold, recall).select("node", "first")
    is_first = (F.col("first.node") == F.col("node")) & F.col("first.id").eqNullSafe(F.col("id"))
    kept = source.select("id", "node", "key").join(found, "node", "left").where(F.col("first").isNull() | is_first)
    # the join has brought equal keys together, so dropping copies shuffles nothing
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def _linked_texts(source: DataFrame, n: int, threshold: float, recall: float) -> DataFrame:
    """Hash of each text with links or copies: ``node``, ``class_id``, ``first``, ``n_links``.

    ``source`` has ``id``, ``text`` and its hash ``node``. ``first`` is the class's first
    document by id, as struct of ``id`` and ``node``.
    """
    ensure_checkpoint_dir(source.sparkSession)
    bands, rows = banding(threshold, recall)
    signed = source.select("id", "node", "text").mapInArrow(
        _signatures(n, bands, rows), T.StructType([source.schema["id"], *_NODE_BANDS])
    )
    nodes = (
        signed.groupBy("node", "bands")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.max("n_grams").alias("n_grams"))
        .checkpoint()
    )
    # equal buckets of several bands count as one, that of the first band
    met = nodes.select("node", "n_grams", F.explode("bands").alias("bucket"))
    by_size, by_grams = F.count("*") / F.lit(BLOCK), F.sum("n_grams") / F.lit(BLOCK_GRAMS)
    buckets = (
        met.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
            F.ceil(F.greatest(by_size, by_grams)).cast("int").alias("blocks"),
        )
        .where("size > 1")
        .groupBy("size", "members", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    own = (
        met.join(buckets, "bucket")
        .groupBy("node")
        .agg(F.collect_list(F.struct("bucket", "blocks")).alias("buckets"))
        .join(nodes, "node")
    )
    texts = source.join(own.withColumnRenamed("node", "_node"), _is_first_of_node()).select(
        "node", "copies", "bands", "buckets", "text"
    )
    sets = texts.mapInArrow(_sets(n), _SETS).dropDuplicates(["node"])
    # every block of a bucket meets every block once
    count = F.col("at.blocks")
    block = F.pmod(F.col("node"), count).cast("int")
    laid = (
        sets.select("node", "copies", "bands", "grams", F.explode("buckets").alias("at"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
        .select(
            F.col("at.bucket").alias("bucket"),
            F.least(block, "other").alias("left"),
            F.greatest(block, "other").alias("right"),
            block.alias("block"),
            *("node", "copies", "bands", "grams"),
        )
    )
    compared = (
        laid.repartition("bucket", "left", "right")
        .sortWithinPartitions("bucket", "left", "right")
        .mapInArrow(_compare(threshold), "node long, root long, links long")
        .checkpoint()
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (
        nodes.join(links, "node", "left")
        .join(roots, "node", "left")
        .where("links > 0 or copies > 1 or root is not null")
        .withColumn("root", F.coalesce("root", "node"))
    )
    # a root that others point to has no row of its own in roots
    named = F.struct(F.col("first_id").isNull().alias("nameless"), F.col("first_id").alias("id"), "node")
    classes = linked.groupBy("root").agg(F.min(named).alias("first"))
    return linked.join(classes, "root").select(
        "node",
        F.col("first.id").alias("class_id"),
        "first",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


_LONGS = T.ArrayType(T.LongType())
_NODE_BANDS = [
    T.StructField("node", T.LongType()),
    T.StructField("bands", _LONGS),
    T.StructField("n_grams", T.LongType()),
]
_SETS = (
    "node long, copies long, bands array<long>, "
    "buckets array<struct<bucket: long, blocks: int>>, grams binary"
)


def _is_first_of_node():
    return F.col("id").eqNullSafe(F.col("first_id")) & (F.col("node") == F.col("_node"))


def _signatures(n: int, bands: int, rows: int) -> Callable:
    """Bucket of each band per text; the band's number fills the highest bits."""
    random = np.random.default_rng(11).integers(0, 1 << 63, (2, bands * rows), np.uint64)
    factors, offsets = random[0] | np.uint64(1), random[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch.column("text")):
                grams, first = shingles(*words(data, bounds, ALPHANUMERIC)[2:], n)
                some = np.flatnonzero(np.diff(first))
                if not len(some):
                    continue
                keys = np.zeros((len(some), bands), np.uint64)
                for k in range(bands * rows):
                    least = np.minimum.reduceat(grams * factors[k] + offsets[k], first[some])
                    keys[:, k // rows] = mix(keys[:, k // rows] ^ least)
                keys = (keys >> np.uint64(8)) | (np.arange(bands, dtype=np.uint64) << np.uint64(56))
                ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands)
                lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
                taken = batch.select(["id", "node"]).take(pa.array(some + part.start))
                arrays = [*taken.columns, lists, pa.array(np.diff(first)[some])]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "node", "bands", "n_grams"])

    return run


def _sets(n: int) -> Callable:
    """Replace texts by their sorted distinct n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in blocks(batch.column("text")):
                grams, first = shingles(*words(data, bounds, ALPHANUMERIC)[2:], n)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                rows = batch.slice(part.start, part.stop - part.start)
                arrays = [*rows.columns[:-1], pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], "grams"])

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal bucket, left and right, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("bucket", "left", "right")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(batch)]):
            key = tuple(keys[:, low]) if high else None
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            if high > low:
                held.append(batch.slice(low, high - low))
                last = key
    if held:
        yield pa.Table.from_batches(held)


def _compare(threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            node, root, links = verified(group.combine_chunks(), threshold)
            arrays = [pa.array(node), pa.array(root), pa.array(links)]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "root", "links"])

    return run


def verified(group: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of a pair of blocks with links: node, smallest linked node, linked documents.

    A pair that meets in several bands counts in the first of them only.
    """
    node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["grams"].combine_chunks()]
    m, size = len(sets), np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(m), size)
    shared = np.bincount(column, minlength=len(grams)) > 1
    rank = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], rank[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((m, m), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        has = np.zeros((m, min(COLUMNS, int(shared.sum()) - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    alike = common >= threshold * (size[:, None] + size - common.astype(np.float64)) - 1e-9
    alike &= node[:, None] < node
    if group["left"][0].as_py() != group["right"][0].as_py():
        alike &= block[:, None] != block
    a, b = np.nonzero(alike)
    keys = group["bands"].combine_chunks().flatten().to_numpy().reshape(m, -1)
    band = group["bucket"][0].as_py() >> 56
    new = ~(keys[a, :band] == keys[b, :band]).any(1)
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], m) + np.bincount(b, copies[a], m)
    root = node.copy()
    while True:
        least = np.minimum(root[a], root[b])
        if (least == root[a]).all() and (least == root[b]).all():
            break
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    linked = links > 0
    return node[linked], root[linked], links[linked].astype(np.int64)
