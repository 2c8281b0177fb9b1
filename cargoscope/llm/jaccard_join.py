"""Exact Jaccard join of shingle sets by partitioning the universe of shingles.

Two sets with a Jaccard similarity of at least ``p`` percent differ in a bounded number of
elements, the budget.  The universe of hashes is cut into segments, more of them for larger
sets, and a set is represented by the signatures of its segments:

* each segment in which two similar sets differ uses up at least one unit of the budget, so a
  set with more non-empty segments than its budget must share a whole segment with each partner.
  It is indexed under the cheapest ``budget + 1`` segments, cost being the number of sets with
  that signature, counted over the whole corpus.  All sets use the same order of cost, so the
  cheapest segment that two similar sets share is always indexed for both;
* a set with too few segments for that is indexed under all its segments and under each of them
  with one element deleted, which finds partners whose every segment differs;
* if even that cannot spend the budget, the set is indexed under its single elements.

Candidates are verified on the full sets.  Only components are reported, so pairs within a group
that is already connected are never formed: first every set is compared with one pivot of its
group, then only sets of different components meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.llm.components import connected_components
from cargoscope.llm.shingles import SHIFT, STEP, mix, shingle_set, word_hashes
from cargoscope.llm.storage import written
from cargoscope.operators.ordering import broadcast_if_small

WORDS = 5
PERCENT = 80
# Sizes within a factor of this share a partition of the universe.
BAND = 4
# Counters for the cost of signatures; a fixed-size summary of the whole corpus.
COUNTERS = 1 << 18
# Signatures with more sets than this are split over several tasks.
SPLIT_SETS = 5_000
# Size of the short bitmaps by which a join rules out pairs, in 64-bit words.
SHORT_WORDS = 8
# Signatures that a set remembers from just before each of its own.
EARLIER = 6
# Signatures that a task gathers before it passes them on.
HELD_SIGNATURES = 200_000
# Pivots among the sets of similar size under one signature.
PIVOTS = 8


def budget(size: int, percent: int) -> int:
    """Most elements in which a set of this size can differ from a similar one."""
    return (100 - percent) * (size + 100 * size // percent) // (100 + percent)


def _signatures(hashes: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, bool]:
    """Signatures of a set under one partition of the universe, and whether all must be indexed."""
    n_segments = max(2, 8 * budget(BAND ** (band + 1), percent) // 5)
    segment = ((hashes >> np.uint64(32)) * np.uint64(n_segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    element = mix(hashes)
    content = np.add.reduceat(element, starts)

    def signed(number: np.ndarray, total: np.ndarray, kind: int = 0) -> np.ndarray:
        return mix(total + (number * np.uint64(256) + np.uint64(4 * band + kind)) * STEP)

    whole, most = signed(segment[starts], content), budget(len(hashes), percent)
    if len(whole) > most:
        return whole, False
    of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
    empty = np.setdiff1d(np.arange(n_segments, dtype=np.uint64), segment)
    parts = [whole, signed(segment, content[of] - element), signed(empty, np.zeros(len(empty), np.uint64))]
    if 2 * len(whole) <= most:
        parts.append(signed(np.zeros(len(hashes), np.uint64), element, 1))
    return np.unique(np.concatenate(parts)), True


def indexed_under(hashes: np.ndarray, percent: int, counts: np.ndarray | None) -> np.ndarray:
    """The signatures under which a set is indexed; all candidates for it when ``counts`` is null."""
    size, band = len(hashes), 0
    while size >= BAND ** (band + 1):
        band += 1
    bands = [band, band + 1] if 100 * size // percent >= BAND ** (band + 1) else [band]
    out = []
    for b in bands:
        signatures, every = _signatures(hashes, b, percent)
        if counts is not None and not every:
            cost = counts[signatures & np.uint64(COUNTERS - 1)]
            signatures = signatures[np.lexsort((signatures, cost))[:budget(size, percent) + 1]]
        out.append(signatures)
    return np.concatenate(out)


def set_key(hashes: np.ndarray) -> int:
    """One 64-bit key for all documents with the same shingle set."""
    return int(mix(np.array([mix(hashes ^ STEP).sum() + np.uint64(len(hashes))]))[0].view(np.int64))


def parity_bits(hashes: np.ndarray) -> bytes:
    """A bitmap of about four bits for each element, 512 at least; each element flips one bit.

    Two bitmaps differ in no more bits than their sets do in elements.
    """
    n_bits = max(64 * SHORT_WORDS, 1 << (4 * len(hashes) - 1).bit_length())
    flips = np.bincount((hashes & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def folded(bits: bytes, n_words: int) -> np.ndarray:
    """A bitmap folded to fewer 64-bit words, as if it had been made for a smaller set."""
    x = np.frombuffer(bits, np.int64)
    while len(x) > n_words:
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return x


def least_difference(left: bytes, right: bytes) -> int:
    """A lower bound of the number of elements that only one of two sets has."""
    n_words = min(len(left), len(right)) // 8
    return int(np.bitwise_count((folded(left, n_words) ^ folded(right, n_words)).view(np.uint64)).sum())


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size and key of each document's set, and each task's counts of signatures."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = np.zeros(COUNTERS, np.int64), set()
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch.doc_id, word_hashes(batch.text.tolist())):
                hashes = shingle_set(found, words)
                key, bits = set_key(hashes) if len(hashes) else None, None
                if key is not None and key not in seen:
                    seen.add(key)
                    bits = parity_bits(hashes)
                    under = indexed_under(hashes, percent, None) & np.uint64(COUNTERS - 1)
                    np.add.at(counts, under.astype(np.int64), 1)
                rows.append((doc_id, len(hashes), key, bits, None))
            yield _summary_rows(rows)
        if seen:
            yield _summary_rows([(None, None, None, None, zlib.compress(counts.tobytes(), 1))])

    return docs.mapInPandas(summarise, "doc_id long, n_shingles long, key long, bits binary, short array<long>, counts binary")


def _summary_rows(rows: list[tuple]) -> pd.DataFrame:
    """Nullable integer columns, since a detour over floats would round the keys."""
    doc_id, size, key, bits, counts = zip(*rows) if rows else ((), (), (), (), ())
    return pd.DataFrame({"doc_id": pd.array(doc_id, "Int64"), "n_shingles": pd.array(size, "Int64"),
                         "key": pd.array(key, "Int64"), "bits": pd.Series(bits, dtype=object),
                         "short": pd.Series([b and folded(b, SHORT_WORDS).tolist() for b in bits], dtype=object),
                         "counts": pd.Series(counts, dtype=object)})


def _total_counts(summaries: DataFrame) -> np.ndarray:
    """Add up the tasks' counts in two levels; every task holds one vector at a time."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for counts in batch.counts:
                total += np.frombuffer(zlib.decompress(counts), np.int64)
        yield pd.DataFrame({"counts": [zlib.compress(total.tobytes(), 1)]})

    vectors = summaries.where(F.col("counts").isNotNull()).select("counts")
    some = max(1, round(vectors.count() ** 0.5))
    row = (vectors.repartition(some).mapInPandas(add, "counts binary").coalesce(1)
           .mapInPandas(add, "counts binary").first())
    return np.frombuffer(zlib.decompress(row.counts), np.int64)


def _postings(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Sets that share a signature with another one: ``signature, key, size, pivot``.

    A task sees the sets of a signature by size and names one of those of similar size their
    pivot.  Frequent signatures are split; their parts meet later through the
    postings, so a set that is alone in its part stays.
    """
    # Signatures share counters; the median is what a counter holds from infrequent ones alone.
    frequent = np.maximum(counts - int(np.median(counts)), 0)

    def rows(signatures: list[np.ndarray], keys: list[int], sizes: list[int]) -> pd.DataFrame:
        lengths = [len(s) for s in signatures]
        signature = np.concatenate(signatures)
        parts = frequent[signature & np.uint64(COUNTERS - 1)] // SPLIT_SETS + 1
        key = np.repeat(np.array(keys, np.int64), lengths)
        return pd.DataFrame({"signature": signature.view(np.int64), "key": key,
                             "size": np.repeat(np.array(sizes, np.int32), lengths),
                             "part": np.where(parts > 1, key % parts, -1).astype(np.int32)})

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            signatures, keys, sizes, held = [], [], [], 0
            for found in word_hashes(batch.text.tolist()):
                hashes = shingle_set(found, words)
                if len(hashes) and (key := set_key(hashes)) not in seen:
                    seen.add(key)
                    signatures.append(indexed_under(hashes, percent, counts))
                    keys.append(key)
                    sizes.append(len(hashes))
                    held += len(signatures[-1])
                if held > HELD_SIGNATURES:
                    yield rows(signatures, keys, sizes)
                    signatures, keys, sizes, held = [], [], [], 0
            if keys:
                yield rows(signatures, keys, sizes)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            signature = rows.signature.to_numpy()
            last = np.searchsorted(signature, signature[-1]) if len(signature) else 0
            if last:
                yield _shared(rows.iloc[:last], percent)
            held = rows.iloc[last:]
        if held is not None and len(held):
            yield _shared(held, percent)

    posted = docs.mapInPandas(post, "signature long, key long, size int, part int")
    return (posted.repartition("signature", "part").sortWithinPartitions("signature", "part", "size", "key")
            .mapInPandas(match, "signature long, key long, size int, pivot long"))


def _shared(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Postings with company, each with its pivot; rows are sorted by signature, part and size."""
    rows = rows.drop_duplicates(["signature", "key"])
    signature, part = rows.signature.to_numpy(), rows.part.to_numpy()
    start = np.append(True, (signature[1:] != signature[:-1]) | (part[1:] != part[:-1]))
    # A set under a signature that is split may have company in another part; -1 is an unsplit one.
    alone = start & np.append(start[1:], True) & (part == -1)
    rows, start = rows[~alone], start[~alone]
    if not len(rows):
        return rows.assign(pivot=rows.key)[["signature", "key", "size", "pivot"]]
    sizes, keys, signature = rows["size"].to_numpy(), rows.key.to_numpy(), rows.signature.to_numpy()
    head = np.flatnonzero(start)
    first = np.repeat(head, np.diff(np.append(head, len(rows))))
    while len(late := np.flatnonzero(sizes * percent > 100 * sizes[first])):
        # The first that is too large to be similar to the smallest starts a group of its own.
        heads = late[np.append(True, first[late][1:] != first[late][:-1])]
        first[late] = heads[np.searchsorted(heads, late, "right") - 1]
    # Pivots are one of the few smallest keys: groups under many signatures meet few pivots, but
    # a set that is not similar to one of them is likely to be similar to another.
    order = np.lexsort((keys, first))
    sizes, keys, signature, first = sizes[order], keys[order], signature[order], first[order]
    members = np.bincount(first, minlength=len(rows))[first]
    pivot = first + (signature.view(np.uint64) >> SHIFT).astype(np.int64) % np.minimum(members, PIVOTS)
    return pd.DataFrame({"signature": signature, "key": keys, "size": sizes, "pivot": keys[pivot]})


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of keys ``a, b`` whose sets are similar.

    Bitmaps rule out nearly all others; only for what remains are texts read again and the full
    sets compared.  ``sets`` has one row for each key: ``key, doc_id, n_shingles, bits``.
    """
    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            most = (100 - percent) * batch.sizes.to_numpy() // (100 + percent)
            apart = np.array([least_difference(x, y) for x, y in zip(batch.left, batch.right)], np.int64)
            yield batch.loc[apart <= most, ["a", "b"]]

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch.key, "hashes": [
                shingle_set(found, words).tobytes() for found in word_hashes(batch.text.tolist())]})

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for left, right in zip(batch.left, batch.right):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[found, ["a", "b"]]

    def with_both(pairs: DataFrame, table: DataFrame, column: str, *more: str) -> DataFrame:
        left = table.select(F.col("key").alias("a"), F.col(column).alias("left"), *[F.col(c).alias(f"{c}_a") for c in more])
        right = table.select(F.col("key").alias("b"), F.col(column).alias("right"), *[F.col(c).alias(f"{c}_b") for c in more])
        return pairs.join(left, "a").join(right, "b")

    pairs = written(with_both(pairs, sets, "bits", "n_shingles")
                    .select("a", "b", "left", "right", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("sizes"))
                    .mapInPandas(likely, "a long, b long"), "likely-pairs")
    wanted = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "key").select("key", "doc_id")
    hashes = written(docs.join(broadcast_if_small(wanted), "doc_id").select("key", "text").mapInPandas(
        read_sets, "key long, hashes binary"), "shingle-sets")
    return with_both(pairs, hashes, "hashes").select("a", "b", "left", "right").mapInPandas(similar, "a long, b long")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Connect documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``.  A document with fewer words than a shingle has one
    shingle, the whole sequence; a null or blank text has none and is linked with nothing.
    Returns ``doc_id, n_shingles, component_id``, the last being the smallest identifier
    reachable by links.  Rows without an identifier are left out; an empty table gives an empty
    result.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = written(_summaries(docs, words, percent), "set-summaries")
    members = summaries.where(F.col("doc_id").isNotNull()).select("doc_id", "n_shingles", "key")
    full, blank = members.where("key is not null"), members.where("key is null")
    alone = blank.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    if full.isEmpty():
        return alone
    postings = written(_postings(docs, words, percent, _total_counts(summaries)), "postings")

    shared = postings.select("key").distinct()
    sets = written(summaries.where("bits is not null").join(shared, "key").groupBy("key").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "bits", "short"), "doc_id").alias("set")).select("key", "set.*"), "sets")
    pivots = postings.where("key != pivot").select(F.col("pivot").alias("a"), F.col("key").alias("b")).distinct()
    links = written(_verified(pivots, docs, sets, words, percent), "pivot-links")
    groups = written(connected_components(links), "groups")

    # What is left: sets under one signature that are not yet connected.
    placed = (postings.select("signature", "key", "size").join(groups.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    open_signatures = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                       F.count(F.lit(1)).alias("sets"))
                       .where("low != high").select("signature", "sets"))
    # Two large sets with a common passage share many signatures.  They meet under the first of
    # them only: under a later one, each set names the signatures just before it in its own order.
    before = Window.partitionBy("key").orderBy("sets", "signature").rowsBetween(-EARLIER, -1)
    placed = (placed.join(open_signatures, "signature").withColumn("earlier", F.collect_list("signature").over(before))
              .join(sets.select("key", "short"), "key"))
    x, y = placed.alias("x"), placed.alias("y")
    apart = sum((F.bit_count(F.col("x.short")[k].bitwiseXOR(F.col("y.short")[k])) for k in range(SHORT_WORDS)), F.lit(0))
    most = F.floor((100 - percent) * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    rest = (x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") < F.col("y.component"))
                   & (F.col("x.size") * 100 >= F.col("y.size") * percent)
                   & (F.col("y.size") * 100 >= F.col("x.size") * percent) & (apart <= most)
                   & ~F.arrays_overlap("x.earlier", "y.earlier"))
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())
    tried = pivots.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = _verified(rest.join(tried, ["a", "b"], "left_anti"), docs, sets, words, percent)
    groups = connected_components(links.union(rest))

    joined = (full.join(groups.withColumnRenamed("node", "key"), "key", "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "key").alias("component")))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "component").select("doc_id", "n_shingles", "component_id").union(alone)


def drop_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest identifier.

    Columns stay as they are, and so do rows without an identifier.  Where several rows share an
    identifier, a group does not tell which of them it means, so all of them stay.
    """
    dropped = (similar_groups(docs, words, percent).groupBy("doc_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.first("component_id").alias("component_id"))
               .where("rows = 1 and doc_id != component_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
