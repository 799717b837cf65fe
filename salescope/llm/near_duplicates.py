"""Grouping near copies of documents.

A document is the set of its word shingles. Sets are sketched by rounds of hashed
placement: each round throws every shingle into one of the sketch's bins and a bin
keeps the smallest value of the first round that reached it. After as many rounds as
there are bins, each further round serves one bin, so every bin fills however small
the set. Sketches that agree in a band of bins make their documents candidates; full
sets decide.

Work on a group of copies is split three ways. Equal sets are one node of the graph.
Candidates meet through one hub per band value, not in pairs. Full sets are compared
in blocks of about ``BLOCK`` documents at most. Where more share a band, those that
the first links leave apart meet by their rarest shingles, which similar sets share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.staging import sifted, stored

SHINGLE = 5
SIMILARITY = 85  # per cent of the union that two linked documents share at least
ROWS = 6  # bins in a band
MISSED = 1.2e-5  # the most pairs, of those just similar enough, that may share no band
BLOCK = 2000
BATCH = 500

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def bands_for(similarity: int) -> int:
    """How many bands a sketch needs to find pairs of that similarity: 24 for 85 %, 38 for 80 %."""
    return math.ceil(math.log(MISSED) / math.log1p(-((similarity / 100) ** ROWS)))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each value."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of the word shingles of a text.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. Fewer words than a shingle form one shingle; no words form none.
    """
    from xxhash import xxh3_64_intdigest

    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _FACTOR + hashes[i : len(words) - size + 1 + i]
    return np.unique(mixed(total))


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` bins for each set; those of empty sets stay unfilled."""
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = np.full((len(sets), size), _EMPTY)
    for turn in range(2 * size):
        if not len(values):
            break
        thrown = mixed(values, turn + 1)
        if turn < size:
            into = ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            into = turn - size
        # The turn leads, so a bin keeps what reached it first.
        value = (np.uint64(turn) << np.uint64(48)) | (thrown & np.uint64(2**48 - 1))
        np.minimum.at(bins.reshape(-1), owner * size + into, value)
        going_on = (bins == _EMPTY).any(axis=1)[owner]
        values, owner = values[going_on], owner[going_on]
    return bins


def signed(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """``key``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``bands`` of each text.

    ``set_id`` is null for rows without a key or words.
    """
    n_bands = bands_for(similarity)
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            for first in range(0, batch.num_rows, BATCH):
                part = batch.slice(first, BATCH)
                sets = [shingle_set(value.as_py()) for value in part.column("text")]
                bins = sketches(sets, n_bands * ROWS).reshape(len(sets), n_bands, ROWS)
                bands = np.broadcast_to(np.arange(1, n_bands + 1, dtype=np.uint64), bins.shape[:2])
                for row in range(ROWS):
                    bands = mixed(bands * _FACTOR + bins[:, :, row])
                ids = [
                    xxh3_128_digest(s.tobytes()) if len(s) and k.is_valid else None
                    for s, k in zip(sets, part.column("key"))
                ]
                offsets = pa.array(np.arange(0, n_bands * len(sets) + 1, n_bands), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    ["key", "n_shingles", "set_id", "bands"],
                )

    return source.mapInArrow(sign, f"key {key_type}, n_shingles bigint, set_id binary, bands array<bigint>")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges ``a, b``: each node with the least node it reaches.

    Returns ``node, component`` for all nodes but the components' least. Each turn
    links neighbours straight to the least node nearby, first upwards and then
    downwards, until every component is a star. A node's neighbours never gather in
    one place: only their minimum does.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        up = stored(up, "edges")
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(down.union(least.select("a", "least")).distinct(), "edges")


def linked(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each set, the position of the first set that links lead to, itself included."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(count), sizes)
    shared = seen[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((count, count), np.float32)
    width = max(1, 4_000_000 // count)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (first, first + width))
        matrix = np.zeros((count, width), np.float32)
        matrix[row[low:high], column[low:high] - first] = 1
        common += matrix @ matrix.T
    union = sizes[:, None] + sizes[None, :] - common
    link = 100 * common.astype(np.int64) >= similarity * union.astype(np.int64)
    root = np.full(count, -1)
    for start in range(count):
        if root[start] < 0:
            new = np.zeros(count, bool)
            new[start] = True
            while new.any():
                root[new] = start
                new = link[new].any(axis=0) & (root < 0)
    return root


def _split(groups: DataFrame, sets: DataFrame, block: int) -> tuple[DataFrame, DataFrame | None]:
    """Blocks of about ``block`` documents at most in which the members of ``groups`` are compared.

    A group that is small enough is one block. Documents of a larger one meet in a
    block for each of their bands. A band that gathers too many is crowded: its
    documents are dealt into blocks, and the one that shares most crowded bands with
    others, such as the original of many edited copies, is in all of them.

    Returns ``node, block`` and the ``node, band`` of crowded bands, if there are any.
    """
    sizes = groups.groupBy("component").count()
    small = sizes.where(F.col("count") <= block).drop("count")
    blocks = groups.join(small, "component").select("node", F.xxhash64("component").alias("block"))
    large = stored(groups.join(sizes.where(F.col("count") > block).drop("count"), "component"), "large-groups")
    if large.isEmpty():
        return blocks, None
    banded = large.join(sets, large.node == sets.rep).select("node", F.explode("bands").alias("band"))
    banded = stored(banded, "large-groups")
    sizes = banded.groupBy("band").count().where("count > 1")
    banded = stored(banded.join(sizes, "band"), "blocks")
    blocks = blocks.union(banded.where(F.col("count") <= block).select("node", "band"))
    crowded = banded.where(F.col("count") > block)
    if crowded.isEmpty():
        return blocks, None
    met = crowded.groupBy("node").agg(F.sum("count").alias("met"))
    hubs = crowded.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    part = F.pmod(F.xxhash64("node", "band"), F.ceil(F.col("count") * 2 / block))
    dealt = crowded.select("node", "band", F.xxhash64("band", part).alias("block"))
    hubs = dealt.select("band", "block").distinct().join(hubs, "band").select("hub", "block")
    return blocks.union(dealt.select("node", "block").union(hubs).distinct()), crowded.select("node", "band")


def _apart(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` of the documents in crowded bands that ``links`` do not join into one group."""
    known = crowded.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = stored(known, "crowded")
    ends = known.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return known.join(ends.where("low != high"), "band").select("node", "component").distinct()


def _rare_shingles(sets: DataFrame, similarity: int) -> DataFrame:
    """The rarest shingles of each set, as many as guarantee that similar sets have one in common.

    ``sets`` has ``node, component, shingles``. Two sets that share ``similarity`` per cent of their
    union miss few of each other's shingles; each keeps one more than it can miss, rarest
    first. Shingles of a single set come before all others and meet nobody, so pages made
    from one template, which differ in more than that, have nothing left to compare.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    rows = sets.select("node", "component", size, F.explode("shingles").alias("shingle"))
    rows = rows.join(rows.groupBy("shingle").count().where("count > 1"), "shingle")
    of_set = Window.partitionBy("node")
    place, shared = F.row_number().over(of_set.orderBy("count", "shingle")), F.count("*").over(of_set)
    kept = F.col("shared") - F.ceil(F.col("size") * similarity / 100) + 1
    rows = rows.withColumns({"place": place, "shared": shared}).where(F.col("place") <= kept)
    return rows.select("shingle", "node", "component", "size")


def _links_between(sets: DataFrame, similarity: int) -> DataFrame:
    """All links ``a, b`` between sets of different components."""
    rare = stored(_rare_shingles(sets, similarity), "rare-shingles")
    largest = rare.groupBy("shingle", "component").count().groupBy("shingle")
    largest = largest.agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("n"))
    # Of two components, one is not the shingle's largest: a large group is not held against itself.
    others = rare.join(largest.where("n > 1"), "shingle").where("component != main")
    others = others.select("shingle", F.col("node").alias("a"), F.col("component").alias("of"), F.col("size").alias("n"))
    near = (F.col("component") != F.col("of")) & (
        100 * F.least("n", "size") >= similarity * F.greatest("n", "size")
    )
    pairs = others.join(rare, "shingle").where(near)
    pairs = pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    return pairs.where(100 * common >= similarity * (F.size("left") + F.size("right") - common)).select("a", "b")


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK, similarity: int = SIMILARITY
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents are linked when their sets share at least ``similarity`` per cent of
    their union; links are confirmed on the full sets. Returns one row for each row of
    ``docs``:
    ``key``, ``n_shingles``, ``component_id`` (the least key that links lead to, its
    own included) and ``kept`` (true for that document). Rows with a null or empty
    text are linked with nothing and kept. So are rows without a key, whose
    ``component_id`` is null. Rows with the same key count as one document.
    """
    rows = stored(signed(docs, key, text, similarity), "signed")
    some = rows.where("set_id IS NOT NULL")
    sets = stored(some.groupBy("set_id").agg(F.min("key").alias("rep"), F.first("bands").alias("bands")), "sets")

    banded = sets.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = banded.join(hubs, "band").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    groups = components(met)
    groups = stored(groups.union(groups.select("component", "component").distinct()), "groups")

    source = docs.select(docs[key].alias("node"), docs[text].alias("text"))
    node_type = source.schema["node"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        root = linked([shingle_set(t.as_py()) for t in table.column("text")], similarity)
        return pa.table({"a": table.column("node"), "b": table.column("node").take(pa.array(root))})

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH):
                part = batch.slice(first, BATCH)
                sets = [shingle_set(t.as_py()).view(np.int64) for t in part.column("text")]
                names = ["node", "component", "shingles"]
                columns = [part.column("node"), part.column("component"), pa.array(sets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)

    def compared(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
        members = sifted(source, nodes, "node").join(blocks, "node")
        return members.groupBy("block").applyInArrow(compare, f"a {node_type}, b {node_type}")

    blocks, crowded = _split(groups, sets, block)
    links = components(compared(groups, blocks))
    if crowded is not None:
        apart = stored(_apart(crowded, links), "apart")
        if not apart.isEmpty():
            texts = sifted(source, apart, "node").join(apart, "node")
            hashed = texts.mapInArrow(hash_texts, f"node {node_type}, component {node_type}, shingles array<bigint>")
            # Rows with the same key count as one document.
            found = _links_between(stored(hashed.dropDuplicates(["node"]), "apart"), similarity)
            links = components(links.toDF("a", "b").union(found))
    of_set = sets.join(links, sets.rep == links.node, "left").select(
        "set_id", F.coalesce("component", "rep").alias("component_id")
    )
    found = rows.join(of_set, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "key"))
    kept = F.coalesce(F.col("key") == F.col("component_id"), F.lit(True))
    return found.select(F.col("key").alias(key), "n_shingles", "component_id", kept.alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
