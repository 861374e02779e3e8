"""Groups of near-duplicate texts.

Each text's shingles are thrown into as many bins as the signature has places (one-permutation hashing); the
smallest of each bin is kept, and an empty bin borrows from a full one chosen at random for that bin (optimal
densification). Texts that agree on one band of places share a bucket. Every bucket is a star: its members are
compared with one centre only, so pairs stay linear in the texts however large a group is. The centre is the
member that shares most buckets with others: the text that the others were made from, or the shortest around a
shared passage. Links are confirmed on the full shingle sets.

A member that is not like its centre may still be like another member. Those texts are searched exactly: two
sets that are similar enough share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.llm.components import connected_components
from haulstar.llm.words import LOWER, mixed, shingle_sets, slices, split_words
from haulstar.session import checkpoint_root

#: Places in a band, and bands. Two texts with a similarity of 0.8 miss each other in all bands once in 190,000 times.
ROWS, BANDS = 6, 40


def signature(shingles: np.ndarray, places: int, borrow: np.ndarray) -> np.ndarray:
    """One value per place from sorted distinct shingles (at least one)."""
    bins = (((shingles >> np.uint64(32)) * np.uint64(places)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, full = np.zeros(places, np.uint64), np.zeros(places, bool)
    values[bins[first]], full[bins[first]] = shingles[first], True
    open_ = np.flatnonzero(~full)
    at = 0
    while len(open_):  # a few columns of the bins' own random orders at a time
        tries = borrow[open_, at:at + 8]
        hits = full[tries]
        found = hits.any(axis=1)
        values[open_[found]] = values[tries[found, hits[found].argmax(axis=1)]]
        open_, at = open_[~found], at + 8
    return values


def borrowing_order(places: int) -> np.ndarray:
    """For each place, all places in an order of its own; the same in every task."""
    return np.argsort(mixed(np.arange(places * places, dtype=np.uint64)).reshape(places, places), axis=1)


def _signatures(width: int, rows: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borrow = borrowing_order(rows * bands)
        weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        names = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, prints, buckets = [], [], []
                for s in shingle_sets(split_words(part.column("text"), LOWER), width):
                    sizes.append(len(s))
                    if len(s):
                        # Two sums over the whole set: equal sets, and in practice no others, agree on both.
                        prints.append(f"{len(s)}:{int(mixed(s).sum()):x}:{int(mixed(~s).sum()):x}")
                        values = signature(s, rows * bands, borrow).reshape(bands, rows)
                        buckets.append(mixed(mixed((values * weights).sum(axis=1)) + names).view(np.int64))
                    else:
                        prints.append(None)
                        buckets.append(np.empty(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.string()),
                     pa.array(buckets, pa.list_(pa.int64()))], ["id", "n_shingles", "print", "buckets"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(split_words(part.column("text"), LOWER), width)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                small, large = (a, b) if len(a) <= len(b) else (b, a)
                if 100 * len(small) < percent * len(large):
                    kept.append(False)
                    continue
                at = np.searchsorted(large, small)
                both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b"))
    return joined.select("a", "b", "a_set", "b_set").mapInArrow(_similar(percent), "a long, b long").checkpoint()


def _among_the_rest(members: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare between texts that share a bucket but, so far, no component.

    Take the shingles of both texts in one order, the rarest first. If the sets are similar enough, the first shingle
    that they share stands near the start of both, as too few would be left after it otherwise. Only texts outside their bucket's main
    component are looked up, so a large group that hangs together already costs nothing here.
    """
    named = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
             .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    mixed_ = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # The component with most members of a bucket is its main one.
    counts = named.join(mixed_.select("bucket"), "bucket").groupBy("bucket", "component").count()
    main = counts.groupBy("bucket").agg(F.max(F.struct("count", "component"))["component"].alias("main"))
    texts = (named.join(main, "bucket").groupBy("id", "component")
             .agg(F.max((F.col("component") != F.col("main")).cast("int")).alias("outside")))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch.column("shingles")):
                s = np.frombuffer(data.as_buffer(), np.int64)
                one = batch.slice(row, 1).select(["id", "component", "outside"])
                yield pa.RecordBatch.from_arrays([*one.take(pa.array(np.zeros(len(s), np.int64))).columns, pa.array(s)],
                                                 ["id", "component", "outside", "shingle"])

    postings = (texts.join(sets, "id").select("id", "component", "outside", "shingles")
                .mapInArrow(spread, "id long, component long, outside int, shingle long").checkpoint())
    rarity = postings.groupBy("shingle").agg(F.count("*").alias("texts"), F.max("outside").alias("asked"))
    least = F.expr(f"(size(order) * {percent} + 99) div 100").cast("int")
    first = (postings.join(rarity, "shingle")
             .groupBy("id", "component", "outside")
             .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle", "asked"))).alias("order"))
             .select("id", "component", "outside", F.size("order").alias("size"),
                     F.posexplode(F.slice("order", F.lit(1), F.size("order") - least + 1)).alias("place", "s"))
             .where("s.texts > 1 AND s.asked = 1")
             .select("id", "component", "outside", "size", "place", F.col("s.shingle").alias("shingle")))
    x = first.where("outside = 1").select("shingle", *(F.col(c).alias(f"x_{c}") for c in ("id", "component", "size", "place")))
    # So many shingles must be shared by sets of these sizes; the first of them can't come later than this in either.
    shared = f"(({percent} * (x_size + size) + {99 + percent}) div {100 + percent})"
    return (x.join(first, "shingle")
            .where(f"x_component <> component AND x_place <= x_size - {shared} AND place <= size - {shared}")
            .select(F.least("x_id", "id").alias("a"), F.greatest("x_id", "id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                          width: int = 5, percent: int = 80, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """``id_column, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and split at white space. A text's set holds its distinct shingles of ``width``
    words, or all its words as one shingle if it has fewer. Texts are linked if the sets' intersection is at least
    ``percent`` per cent of their union; ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the text with that id. ``id_column`` holds whole numbers.

    A null or blank text has no shingle and is linked with nothing. A row without an id is linked with nothing and
    kept, with a null component. Rows that repeat an id count as one document. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = texts.mapInArrow(_signatures(width, rows, bands),
                              "id long, n_shingles long, print string, buckets array<long>").checkpoint()
    # Texts with equal sets are one text from here on, named by the smallest id.
    firsts = signed.where("id IS NOT NULL AND print IS NOT NULL").groupBy("print").agg(F.min("id").alias("first"))
    placed = (signed.join(firsts, "print").where("id = first").dropDuplicates(["id"])
              .select("id", F.explode("buckets").alias("bucket")))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = placed.join(shared, "bucket").checkpoint()
    rank = members.groupBy("id").agg(F.sum("members").alias("popularity"))
    ranked = members.join(rank, "id")
    centres = ranked.groupBy("bucket").agg(F.min(F.struct(-F.col("popularity"), "id"))["id"].alias("centre"))
    star = (members.join(centres, "bucket").where("id <> centre")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct().checkpoint())
    sets = (texts.join(members.select("id").distinct(), "id").dropDuplicates(["id"])
            .mapInArrow(_sets(width), "id long, shingles binary").checkpoint())
    links = _confirmed(star, sets, percent)
    found = connected_components(links, "a", "b")
    groups = found.withColumnRenamed("node", "first")
    more = _confirmed(_among_the_rest(members, sets, found, percent), sets, percent)
    if not more.isEmpty():
        # The few links found last join whole components.
        ends = [found.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")) for end in "ab"]
        joined = more.join(ends[0], "a", "left").join(ends[1], "b", "left").select(
            F.coalesce("a_in", "a").alias("a"), F.coalesce("b_in", "b").alias("b"))
        merged = connected_components(joined, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("top"))
        known = groups.union(merged.select("component", "component")).groupBy("first").agg(F.min("component").alias("component"))
        groups = known.join(merged, "component", "left").select("first", F.coalesce("top", "component").alias("component"))
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return (signed.select("id", "n_shingles", "print").join(firsts, "print", "left").join(groups, "first", "left")
            .select(F.col("id").alias(id_column), "n_shingles", group.alias("component_id"),
                    F.coalesce(F.col("id") == group, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id."""
    groups = near_duplicate_groups(docs, id_column, text_column, **options)
    dropped = groups.where("NOT kept").select(id_column).distinct()
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
