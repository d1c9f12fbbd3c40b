"""N-gram Jaccard join: groups of documents linked by similar sets of word shingles.

1. Every text becomes a set of hashed shingles.  Texts with equal sets are one node.
2. Similar sets share an element among their first few in any fixed order, so each
   node is dealt to the elements of such a prefix.  Elements found in many documents
   come last in the order, which keeps the groups small.  Nodes too far apart in size
   to be similar leave the group at once.
3. Inside each group a signature tree finds which nodes may be similar.
4. Nodes connected that way meet once more with their full sets, and exact
   intersection sizes decide which are linked.

Groups above ``BLOCK`` nodes are cut into blocks, and each pair of blocks is a task of
its own.  No step lists all pairs: a comparison is skipped once both sides are known
to be connected.

NULL, empty and white-space texts have no shingles and are linked with nothing.  A
text with fewer words than a shingle is one shingle.  Repeated rows are linked like
any equal texts.  A NULL key stays in the result, without taking part in the
smallest key of its component.  Nodes are told apart by a 64-bit hash of the set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import may_contain, membership_bits, slices, written
from panelcast.llm.components import components
from panelcast.llm.groups import binary_rows, whole_groups
from panelcast.llm.signature_tree import linked, possible_groups, signature
from panelcast.llm.words import hashed_words, mix, shingles, text_chunks

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK = 2048
# Elements of all sets that a task holds for a block; two blocks meet in one task.
BLOCK_ELEMENTS = 1 << 20
# An element counts as frequent if it is in the prefix of more than this share of all texts.
FREQUENT_SHARE = 1 / 1000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_chunks(texts):
        words, begin = hashed_words(data, offsets, fold_case=True)
        for a, b in zip(begin[:-1], begin[1:], strict=True):
            yield np.unique(shingles(words[a:b], size))


def _node(elements: np.ndarray) -> int:
    return int(mix(np.bitwise_xor.reduce(mix(elements), keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def _prefix(elements: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The elements of which one is shared with every set similar enough; rare ones first."""
    n = len(elements)
    length = n - -(-percent * n // 100) + 1
    if len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, elements), len(frequent) - 1)] == elements
        elements = np.concatenate((elements[~late], elements[late]))
    return elements[:length]


def _frequent_elements(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    """Elements in many prefixes.  They only order the sets, so rough counts do: a batch
    reports the elements that are frequent in it.  Over all batches, no more can pass the
    share than the mean prefix length divided by it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for batch in batches:
            parts = [_prefix(s, none, percent) for s in shingle_sets(batch.column("text"), size) if len(s)]
            if parts:
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                often = n > max(2, FREQUENT_SHARE * len(parts))
                yield pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["element", "n"])

    counts = docs.select("text").mapInArrow(count, "element long, n long").groupBy("element").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > FREQUENT_SHARE * docs.count()).select("element").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _nodes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of ``docs``: its key, number of shingles, node, prefix and signature."""
    frequent = _frequent_elements(docs, size, percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            sets = list(shingle_sets(part.column("text"), size))
            full = [len(s) > 0 for s in sets]
            yield pa.record_batch([
                part.column("key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_node(s) if ok else None for s, ok in zip(sets, full, strict=True)], pa.int64()),
                pa.array([_prefix(s, frequent, percent).view(np.int64) if ok else None
                          for s, ok in zip(sets, full, strict=True)], pa.list_(pa.int64())),
                pa.array([signature(s).tobytes() if ok else None for s, ok in zip(sets, full, strict=True)], pa.binary()),
            ], ["key", "n", "node", "prefix", "signature"])

    return written(docs.mapInArrow(
        describe, "key long, n long, node long, prefix array<long>, signature binary"), "shingle_nodes")


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal the rows of each group to pairs of its ``blocks``, sorted so that a pair's rows meet."""
    blocks = F.ceil("blocks").cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    pairs = rows.withColumn("own", own).withColumn("other", other).withColumns(
        {"i": F.least("own", "other").cast("long"), "j": F.greatest("own", "other").cast("long")}).drop("own", "other", "blocks")
    return pairs.repartition(group, "i", "j").sortWithinPartitions(group, "i", "j")


def _links(rows: DataFrame, group: str, labels: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` from every node to the first one that ``labels`` puts it with."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, [group, "i", "j"]):
            node = batch.column("node").to_numpy()
            first = np.concatenate([a + labels(batch.slice(a, b - a)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            apart = first != np.arange(len(node))
            yield pa.record_batch([pa.array(node[apart]), pa.array(node[first[apart]])], ["a", "b"])

    return rows.mapInArrow(join, "a long, b long").where("a <> b").distinct()


def _members(nodes: DataFrame, percent: int) -> DataFrame:
    """``(element, node)`` for nodes that may have a similar one with the same prefix element.

    The first element that two sets share tells how many they can share at all: no more
    than either has from there on.  So a set can say how large a partner may be, and most
    sets that meet by chance are too far apart in size for that.
    """
    dealt = nodes.select("node", "n", F.posexplode("prefix").alias("place", "element")).repartition("element")
    size = percent * F.col("n")
    sized = dealt.select("element", "node", size.alias("size"), ((100 + percent) * (F.col("n") - F.col("place")) - size).alias("most"))
    by_size = Window.partitionBy("element").orderBy("size", "node")
    smaller = by_size.rowsBetween(Window.unboundedPreceding, -1)
    has_larger = F.lead("size").over(by_size) <= F.col("most")
    has_smaller = (F.max("most").over(smaller) >= F.col("size")) & (F.min("size").over(smaller) <= F.col("most"))
    return sized.withColumns({"has_larger": has_larger, "has_smaller": has_smaller}).where(
        "has_larger OR has_smaller").select("element", "node")


def _possible_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a prefix element and may be similar by signature."""
    members = written(_members(nodes, percent), "shingle_groups")
    shared = members.groupBy("element").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("who")).where("members > 1")
    # Elements shared by the same nodes make equal groups, of which one is enough.
    groups = shared.groupBy("members", "who").agg(F.min("element").alias("element")).drop("who")
    sized = groups.select("element", (F.col("members") / BLOCK).alias("blocks"))
    # Groups grow with the texts, so both sides are shuffled at every size.
    described = members.join(sized.hint("merge"), "element").join(nodes.select("node", "n", "signature").hint("merge"), "node")

    def labels(group: pa.RecordBatch) -> np.ndarray:
        bits, offsets = binary_rows(group.column("signature"))
        return possible_groups(group.column("n").to_numpy(), np.split(bits, offsets[1:-1]), percent)

    return _links(_in_blocks(described, "element"), "element", labels)


def _linked_nodes(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between nodes of one cluster whose full sets are similar.

    ``clusters`` has the ``component`` and the set size ``n`` of each node.
    """
    wanted = membership_bits(clusters, "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            found = {}
            for elements in shingle_sets(part.column("text"), size):
                if len(elements):
                    node = _node(elements)
                    if may_contain(wanted, np.array([node])).all():
                        found[node] = elements.tobytes()
            yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["node", "elements"])

    blocks = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_ELEMENTS)
    sized = clusters.drop("n").join(clusters.groupBy("component").agg(blocks.alias("blocks")), "component")
    rows = docs.select("text").mapInArrow(sets, "node long, elements binary").join(sized, "node").dropDuplicates(["node"])

    def labels(group: pa.RecordBatch) -> np.ndarray:
        # By size, a set's possible partners are the ones right after it.
        by = np.argsort(np.diff(binary_rows(group.column("elements"))[1]), kind="stable")
        raw, offsets = binary_rows(group.column("elements").take(pa.array(by)))
        _, element = np.unique(raw.view(np.uint64), return_inverse=True)
        begin, n = offsets // 8, np.diff(offsets) // 8
        last = np.searchsorted(percent * n, 100 * n, side="right")
        mark = np.zeros(int(element.max()) + 1, bool)
        found = np.arange(len(n))
        for k, end in enumerate(last):
            if (found[k:end] == found[k]).all():
                continue
            own = element[begin[k] : begin[k + 1]]
            mark[own] = True
            common = np.add.reduceat(mark[element[begin[k] : begin[end]]], begin[k:end] - begin[k], dtype=np.int64)
            mark[own] = False
            near = k + np.flatnonzero((100 + percent) * common >= percent * (n[k:end] + n[k]))
            found = linked(found, np.full(len(near), k), near)
        labels = np.empty(len(n), np.int64)
        labels[by] = by[found]
        return labels

    return _links(_in_blocks(rows, "component"), "component", labels)


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``(<key>, n_shingles, component_id)`` for every row of ``docs``.

    Rows are linked when their sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest integer key that links lead to.
    """
    texts = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    rows = _nodes(texts, shingle_words, percent)
    nodes = written(rows.where("n > 0").dropDuplicates(["node"]).select("node", "n", "prefix", "signature"), "shingle_sets")
    clusters = components(_possible_links(nodes, percent))
    clusters = written(clusters.join(nodes.select("node", "n"), "node"), "possible_clusters")
    found = components(_linked_nodes(texts, clusters, shingle_words, percent))
    placed = rows.select("key", "n", "node").join(found, rows["node"] == found["node"], "left").select(
        "key", "n", F.coalesce("component", rows["node"]).alias("component"))
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("least"))
    return placed.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under links of 85 % similar sets of four-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return similar_documents(docs, shingle_words=4, percent=85)
