"""Near duplicates by one-permutation MinHash, banded buckets and star-shaped links.

1. Every text becomes the set of its distinct word shingles and a signature of one
   minimum per bin of the hash range. An empty bin borrows from a non-empty one that a
   fixed random sequence of bins reaches first (optimal densification), so short texts
   get unbiased signatures too.
2. Texts with equal sets are one class at once. Only one text of each class goes on.
3. Four signature values make a band, and texts that share a band share a bucket. With
   32 bands, two texts of similarity 0.8 miss each other with probability 5e-8.
4. A bucket gives each member one link, to the bucket's hub, never all pairs. The link
   is confirmed on the full shingle sets, and confirmed links are joined to components.
5. A text that isn't similar to the hub may still be similar to another member. Buckets
   that hold several components therefore get two further hubs. A bucket is done when it is
   one component or when every member has been a hub.
6. The texts of the buckets left are settled by an exact join on their rarest shingles. Two
   similar texts always share one of them, while a passage that many texts have in common
   isn't among them. It asks for far fewer comparisons than more hubs would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.tables import members_filter, stored, without_ids
from tallyhouse.llm.words import WordHashes, mixed, shingle_set

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
_SHIFT = np.uint64(64 - (BINS - 1).bit_length())
_BINS = np.arange(BINS, dtype=np.uint64)
_PROBES = np.random.default_rng(7).integers(0, BINS, (4096, BINS))
_SALTS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
HUBS = 2  # further hubs of a bucket that holds several components
SLOTS = 2**20  # counters that tell rare shingles from common ones
_ORDERS = 2**52
_FACTORS = mixed(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One minimum for each bin of the hash range, from a sorted, non-empty set of hashes."""
    first = np.minimum(np.searchsorted(shingles, _BINS << _SHIFT), len(shingles) - 1)
    values = shingles[first]
    filled = (values >> _SHIFT) == _BINS
    empty = np.flatnonzero(~filled)
    done = 0
    while len(empty):
        probes = _PROBES[done : done + max(16, done), empty]
        if not len(probes):  # no bin of the whole sequence was filled: take the first that is
            values[empty] = shingles[0]
            break
        hit = filled[probes]
        found = hit.any(axis=0)
        values[empty[found]] = values[probes[hit.argmax(axis=0)[found], np.flatnonzero(found)]]
        empty, done = empty[~found], done + len(probes)
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a signature."""
    return mixed((values.reshape(BANDS, ROWS) * _FACTORS).sum(axis=1, dtype=np.uint64) ^ _SALTS)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width, cache)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    bands.append(band_keys(signature(shingles)))
            offsets = np.concatenate(([0], np.cumsum(np.array(sizes) > 0))) * BANDS
            flat = np.concatenate(bands).view(np.int64) if bands else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, hub, hub_set = WordHashes(), None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                if b != hub:
                    hub, hub_set = b, shingle_set(text_b.as_py(), width, cache)
                own = shingle_set(text_a.as_py(), width, cache)
                common = len(np.intersect1d(own, hub_set, assume_unique=True))
                keep.append(100 * common >= percent * (len(own) + len(hub_set) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirm(links: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The components ``a`` and ``b`` of links (``a`` to hub ``b``) whose full shingle sets are similar enough."""
    own = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    hubs = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    rows = links.join(own, "a").join(hubs, "b").select("component", "hub_component", "b", "text_a", "text_b")
    return rows.mapInArrow(_confirmed(width, percent), "a long, b long")


def _possible(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Links of ``members`` to the ``hubs`` of their buckets, where sizes allow the similarity."""
    smaller, larger = F.least("n_shingles", "hub_size"), F.greatest("n_shingles", "hub_size")
    return (
        members.join(hubs, "bucket")
        .where((F.col("component") != F.col("hub_component")) & (100 * smaller >= percent * larger))
        .withColumnRenamed("doc_id", "a")
    )


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def _slot_counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, counts = WordHashes(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _slots(shingle_set(text.as_py(), width, cache)), 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["slot", "n"])

    return run


def _rarest(width: int, percent: int, counts):
    """The rarest shingles of each text, so many that every similar text has one of them among its own.

    A similar text shares at least ``percent`` of a text's shingles. In one common order of
    all shingles, the first shared one thus comes before the last ``percent`` of either text.
    ``rest`` says how many shingles of the text come from this one on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(3):
                shingles = shingle_set(text.as_py(), width, cache)
                shared = -(-percent * len(shingles) // 100)
                order = np.argsort(counts.value[_slots(shingles)], kind="stable")
                found.append(shingles[order[: len(shingles) - max(shared, 1) + 1]])
            rows = np.repeat(np.arange(batch.num_rows), [len(f) for f in found[1:]])
            columns = [c.take(pa.array(rows)) for c in batch.columns[:3]]
            places = np.concatenate([np.arange(len(f)) for f in found])
            rest = pa.array(columns[1].to_numpy() - places)
            shingle = pa.array(np.concatenate(found).view(np.int64))
            names = ["doc_id", "n_shingles", "component", "shingle", "rest"]
            yield pa.RecordBatch.from_arrays([*columns, shingle, rest], names)

    return run


def _all_possible(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Every pair of ``members`` from different components that may be similar, as links.

    Texts that share a rare shingle and mostly belong to one component are paired with the
    others only, so a large component costs no pairs within itself.
    """
    left = stored(members.select("doc_id", "n_shingles", "component").distinct().join(texts, "doc_id"), "unsettled")
    slots = left.select("text").mapInArrow(_slot_counts(width), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(SLOTS, np.int64)
    table = slots.toArrow()
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    shared_counts = left.sparkSession.sparkContext.broadcast(counts)

    rows = left.select("doc_id", "n_shingles", "component", "text")
    schema = "doc_id long, n_shingles long, component long, shingle long, rest long"
    rare = stored(rows.mapInArrow(_rarest(width, percent, shared_counts), schema), "rare_shingles")
    sizes = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    rare = stored(rare.join(largest.where("parts > 1").drop("parts"), "shingle"), "shared_shingles")
    others = rare.where("component <> main").select(
        "shingle",
        F.col("doc_id").alias("b"),
        F.col("n_shingles").alias("hub_size"),
        F.col("component").alias("hub_component"),
        F.col("rest").alias("hub_rest"),
    )
    once = (F.col("component") == F.col("main")) | (F.col("component") < F.col("hub_component"))
    # From the first shared shingle on, both texts must have as many left as similar texts of their sizes share.
    enough = (100 + percent) * F.least("rest", "hub_rest") >= percent * (F.col("n_shingles") + F.col("hub_size"))
    pairs = rare.join(others, "shingle").where(once & (F.col("component") != F.col("hub_component")) & enough)
    swapped = F.col("doc_id") < F.col("b")
    a, b = F.struct(F.col("doc_id").alias("id"), "component"), F.struct(F.col("b").alias("id"), F.col("hub_component").alias("component"))
    pairs = pairs.select(F.when(swapped, b).otherwise(a).alias("x"), F.when(swapped, a).otherwise(b).alias("y")).distinct()
    return pairs.select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.component").alias("component"), F.col("y.component").alias("hub_component")
    )


def _relabelled(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` after the components that ``found`` links have become one.

    ``labels`` has a row (``id``, ``component``) for each text but the smallest of its
    component, so only the linked components' ids form a graph, not all their texts.
    """
    joined = components(found).where("id <> component")
    moved = joined.select(F.col("id").alias("component"), F.col("component").alias("next"))
    kept = labels.join(moved, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
    return stored(kept.union(joined), "labels")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two texts are linked when their sets of distinct ``shingle_words``-word shingles have
    ``100 * intersection >= percent * union``; a text with fewer words is one shingle.
    ``component_id`` is the smallest id reachable over links, and the row with that id is
    kept. A text that is NULL or has no word is linked with nothing and kept, as is a row
    without an id. Rows that repeat an id get the same verdict. An empty table gives an
    empty result, and other input columns don't matter.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = stored(
        source.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        "sketches",
    )
    usable = sketches.where("set_key is not null and doc_id is not null")
    equal = stored(
        usable.groupBy("set_key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "equal_sets",
    )
    copies = stored(usable.join(equal, "set_key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"), "copies")
    distinct = usable.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")

    members = distinct.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket").withColumn("component", F.col("doc_id")), "buckets")
    ids = members.select("doc_id").distinct()
    texts = stored(source.where(members_filter(ids, "doc_id")).join(ids, "doc_id").dropDuplicates(["doc_id"]), "texts")

    # One link for each text, to the hub it meets most often, is enough to gather the large groups.
    hub = F.struct(F.col("doc_id").alias("b"), F.col("n_shingles").alias("hub_size"), F.col("component").alias("hub_component"))
    lowest = members.groupBy("bucket").agg(F.min_by(hub, "doc_id").alias("hub")).select("bucket", "hub.*")
    met = _possible(members, lowest, percent).groupBy("a", "b").agg(F.count("*").alias("together"))
    best = met.groupBy("a").agg(F.max_by("b", F.struct("together", -F.col("b"))).alias("b"))
    tried = stored(best, "possible_links")
    links = tried.select("a", "b", F.col("a").alias("component"), F.col("b").alias("hub_component"))
    labels = copies.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = stored(_confirm(links, texts, shingle_words, percent), "confirmed_links")

    order = F.pmod(F.xxhash64("doc_id", "bucket"), F.lit(_ORDERS))
    for done in (0, HUBS):
        if not found.isEmpty():
            labels = _relabelled(labels, found)
        now = labels.select(F.col("id").alias("doc_id"), F.col("component").alias("now"))
        placed = members.where(F.col("n") > done).join(now, "doc_id", "left")
        placed = placed.withColumn("component", F.coalesce("now", "doc_id")).drop("now")
        mixed_ones = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = stored(placed.join(mixed_ones.where("low <> high").select("bucket"), "bucket"), "buckets")
        if members.isEmpty():
            break
        if done:
            links = _all_possible(members, texts, shingle_words, percent).join(tried, ["a", "b"], "left_anti")
            found = stored(_confirm(stored(links, "possible_links"), texts, shingle_words, percent), "confirmed_links")
            if not found.isEmpty():
                labels = _relabelled(labels, found)
            break
        ordered = members.withColumn("order", order)
        place = F.col("order") / _ORDERS * F.col("n")  # below n, so each member is a hub in one pass
        hubs = ordered.where(place < HUBS).select("bucket", hub.alias("hub"), F.col("order").alias("hub_order"))
        later = (F.col("hub_order") < F.col("order")) | ((F.col("hub_order") == F.col("order")) & (F.col("b") < F.col("a")))
        links = _possible(ordered, hubs.select("bucket", "hub.*", "hub_order"), percent).where(later)
        links = links.select("a", "b", "component", "hub_component").distinct().join(tried, ["a", "b"], "left_anti")
        links = stored(links, "possible_links")
        tried = tried.union(links.select("a", "b"))
        found = stored(_confirm(links, texts, shingle_words, percent), "confirmed_links")

    component = F.coalesce("component", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` of which near duplicates keep one for each group, with all their columns."""
    return without_ids(docs, near_duplicates(docs, shingle_words, percent).where("not kept"))
