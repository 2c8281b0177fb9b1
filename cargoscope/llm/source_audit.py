"""How far the sources of each language differ in their use of words.

Every count that a term has in a source is a level, and (source, level) is an indicator column
over the terms.  The product of these columns with their own transpose holds the joint table of
every pair of sources: how many terms have one level here and another there.  A pair of levels
costs the difference of the two shares, so pricing the joint tables gives all distances at once.
The product is formed exactly, over blocks of terms with similar counts, which share levels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.llm.storage import written

# Letters A to Z in lower case, and every byte of a character outside ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LEAST_DOCUMENTS = 30
# A share of 1 in whole numbers, and what is added to each count.
UNIT, ADDED = 1_000_000_000, 5
TOP_TERMS = 50
# Terms counted in a task before they are passed on, and the size of a block of the product.
HELD_TERMS = 400_000
BLOCK_TERMS, BLOCK_COLUMNS = 256, 1024
COUNTS_SCHEMA = "lang string, source string, term binary, n long, documents long"
COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "documents": pa.int64()})
DISTANCE_SCHEMA = "lang string, a int, b int, value long"


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, by language and source."""
    held = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(n), "source": [source] * len(n), "term": list(n), "n": list(n.values()),
                "documents": [documents[t] for t in n]}, COUNTS)
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = Counter(TERM.findall(text.lower()))
            n, documents = held[lang, source]
            n.update(found)
            documents.update(found.keys())
        if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count, in whole billionths from 1 on."""
    wide = (count + ADDED).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + terms * ADDED).cast("decimal(28,0)")) + 1


def joint_tables(levels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The joint table of every two columns of ``levels`` (terms by groups), block by block.

    Yields the groups and levels of some rows, those of some columns, and how many terms have
    both.  All groups and levels that occur are covered, in each order of the two.
    """
    columns = [np.unique(c, return_inverse=True) for c in levels.T]
    group = np.repeat(np.arange(len(columns)), [len(u) for u, _ in columns])
    level = np.concatenate([u for u, _ in columns])
    first = np.searchsorted(group, np.arange(len(columns)))
    indicators = np.zeros((len(levels), len(group)), np.float32)
    for start, (_, at) in zip(first, columns):
        indicators[np.arange(len(levels)), start + at] = 1
    parts = [slice(a, a + BLOCK_COLUMNS) for a in range(0, len(group), BLOCK_COLUMNS)]
    for a in parts:
        for b in parts:
            yield group[a], level[a], group[b], level[b], indicators[:, a].T @ indicators[:, b]


def distances(shares: np.ndarray) -> np.ndarray:
    """The sum over terms (rows) of the absolute difference between every two groups (columns)."""
    total = np.zeros((shares.shape[1],) * 2, np.int64)
    for left, p, right, q, terms in joint_tables(shares):
        cost = terms * np.abs(p[:, None] - q).astype(np.float64)
        rows, columns = np.flatnonzero(np.diff(left, prepend=-1)), np.flatnonzero(np.diff(right, prepend=-1))
        priced = np.add.reduceat(np.add.reduceat(cost, rows, axis=0), columns, axis=1)
        total[np.ix_(left[rows], right[columns])] += priced.astype(np.int64)
    return total


def _priced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distances between the sources of each language over the terms of this task."""
    totals = {}
    for frame in frames:
        for lang, some in frame.groupby("lang", sort=False):
            for start in range(0, len(some), BLOCK_TERMS):
                shares = np.stack(some.shares.iloc[start:start + BLOCK_TERMS].to_numpy())
                # Few terms at a time where almost every count is a level of its own.
                step = max(1, BLOCK_COLUMNS // max(1, sum(len(np.unique(c)) for c in shares.T) // len(shares)))
                for at in range(0, len(shares), step):
                    totals[lang] = totals.get(lang, 0) + distances(shares[at:at + step])
    for lang, total in totals.items():
        a, b = np.nonzero(~np.eye(len(total), dtype=bool))
        yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": total[a, b]})


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` needs ``text``, ``lang`` and ``source``, where null counts as empty; other columns
    are ignored.  Terms are runs of letters A to Z, taken as lower case, and of characters
    outside ASCII.  Terms in fewer than ``least_documents`` documents of a language are left out
    there.  Returns ``lang, source, part, item, value, rank``: for part ``pair`` every other
    source of the language with its distance (0 in a language without terms), for part ``term``
    the ``top_terms`` terms that the source uses more than its language does.  Larger values
    rank first, ties in the order of the item's bytes.  Repeated documents count each time; an
    empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = written(texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_counts, COUNTS_SCHEMA)
                     .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
                     "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))
    used = written(counts.drop("documents").join(kept, ["lang", "term"]), "kept-counts")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = used.groupBy("lang").agg(F.sum("n").alias("lang_total")).join(
        used.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang")
    groups = written(texts.select("lang", "source").distinct().join(langs, "lang", "left")
                     .join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"]), "groups")

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "everywhere", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("everywhere"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"),
                                         F.col("term").cast("string").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    # A row for each term, with its share in every source of the language.
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))
    catalogue = (groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", absent.alias("absent")))).alias("g")))
    rows = written(shares.groupBy("lang", "term").agg(F.first("everywhere").alias("everywhere"),
                                                      F.map_from_entries(F.collect_list(F.struct("source", "p"))).alias("p"))
                   .join(catalogue, "lang").select("lang", "everywhere", F.transform(
                       "g", lambda g: F.coalesce(F.col("p")[g["source"]], g["absent"])).alias("shares")), "term-shares")
    priced = (rows.repartitionByRange("lang", "everywhere").sortWithinPartitions("lang", "everywhere")
              .mapInPandas(_priced, DISTANCE_SCHEMA).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
              .join(catalogue, "lang")
              .select("lang", F.col("g")[F.col("a")]["source"].alias("source"), F.col("g")[F.col("b")]["source"].alias("item"), "value"))
    # A language without kept terms has no rows there: its sources do not differ.
    alike = groups.where("terms = 0").select("lang", "source")
    alike = (alike.join(alike.withColumnRenamed("source", "item"), "lang").where("source != item")
             .withColumn("value", F.lit(0).cast("long")))
    pairs = priced.unionByName(alike).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    leading = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(leading)
