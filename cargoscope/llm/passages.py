"""Passages that repeat across documents, also when they were edited.

Texts are reduced to seeds: of all runs of a few words, those whose hash is small, so two texts
that share a run agree on whether it is a seed, and the smallest of each window of neighbours, so
that no stretch is without one, even if it repeats a short line over and over.  Each seed is matched with the first
document that has it, which keeps matches linear in the number of copies.  So is each pair of
seeds some way apart: where both halves of a passage are common lines with other first documents,
only the documents with the whole passage share the pairs across its middle.  Documents that are
read together are matched with each other first, so however common a seed is, only one of them
asks for it elsewhere.  The matches between two documents are chained in order with a cost for
gaps, and the texts are aligned along each chain to find where the passage begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.llm.shingles import STEP, mix, ngram_hashes, word_hashes
from cargoscope.llm.storage import written

SEED_WORDS = 5
# Share of all runs of words that are seeds by a small hash alone.
SEED_SHARE = 0.25
# Runs of words of which the smallest is a seed and begins a pair of seeds.
WINDOW = 12
# A seed is paired with the next one at least this many words on, so a pair spans half a passage or more.
PAIR_WORDS = 22
MIN_WORDS = 50
MIN_IDENTITY = 0.8
# Cost of each word skipped between two seeds, in matched words.  Two seeds of a passage may be 50 words apart.
GAP_COST = 0.05
# Words read beyond the ends of a chain; what lies further has seeds and chains of its own.
MARGIN = 100
# Edits that an alignment steps over, as words skipped in either text, small and even ones first.
STEPS = sorted(((a, b) for a in range(9) for b in range(9) if a + b), key=lambda s: (sum(s), abs(s[0] - s[1])))
# Words that must agree after an edit.
RESUME_WORDS = 2
# An alignment ends once the edits since its best place outnumber the words that agree by this many.
MAX_LOSS = 10
# Texts whose seeds are matched with each other before the exchange.
DOCS_TOGETHER = 1000


def text_seeds(words: np.ndarray, k: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of the seeds of a text, then those of its pairs of seeds.  Keys of pairs are odd, others even."""
    if len(words) < k:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    kmers = ngram_hashes(words, k)
    views = np.lib.stride_tricks.sliding_window_view(kmers, min(WINDOW, len(kmers)))
    chosen = np.zeros(len(kmers), bool)
    chosen[views.argmin(axis=1) + np.arange(len(views))] = True
    at = np.flatnonzero(chosen | (kmers < np.uint64(SEED_SHARE * 2 ** 64)))
    seeds, begins = kmers[at], np.flatnonzero(chosen[at])
    other = np.searchsorted(at, at[begins] + PAIR_WORDS)
    begins, other = begins[other < len(at)], other[other < len(at)]
    pairs = mix(seeds[begins] * STEP + seeds[other])
    # The hashes of seeds are small numbers, so they are spread again.
    keys = np.concatenate([mix(seeds) & ~np.uint64(1), pairs | np.uint64(1)])
    return keys.view(np.int64), np.concatenate([at, at[begins]]).astype(np.int32)


def first_holders(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of the first row with the same key, for rows sorted by key."""
    new = np.append(True, key[1:] != key[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return doc[first], at[first]


def best_chains(x: list[int], y: list[int], weight: float = SEED_WORDS, gap: float = GAP_COST) -> list[list[int]]:
    """Group matches ``(x, y)``, sorted by ``x``, into chains that ascend in both.

    A chain scores ``weight`` for each match less ``gap`` for each word between them.  The best
    predecessor of a match is a prefix maximum over ``y``, kept in a Fenwick tree.
    """
    rank = {v: k + 1 for k, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    waiting: list[int] = []
    for i in range(len(x)):
        if i and x[i] != x[i - 1]:  # matches at the same place cannot follow each other
            for j in waiting:
                entry, node = (score[j] + gap * (x[j] + y[j]), j), rank[y[j]]
                while node < len(tree):
                    if entry > tree[node]:
                        tree[node] = entry
                    node += node & -node
            waiting = []
        best, node = (-1e18, -1), rank[y[i]] - 1
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain = best[0] - gap * (x[i] + y[i])
        score[i], before[i] = (weight + gain, best[1]) if gain > 0 else (weight, -1)
        waiting.append(i)
    used, chains = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _follow(x: list[int], y: list[int], i: int, j: int) -> tuple[int, int, int]:
    """Align from ``(i, j)`` on over small edits: the ends of the best stretch and the words that agree in it."""
    same, edits, best = 0, 0, (0, i, j, 0)
    while i < len(x) and j < len(y):
        if x[i] == y[j]:
            i, j, same = i + 1, j + 1, same + 1
            if same - edits >= best[0]:
                best = (same - edits, i, j, same)
            continue
        if best[0] - same + edits > MAX_LOSS:
            break
        for a, b in STEPS:
            if x[i + a:i + a + RESUME_WORDS] == y[j + b:j + b + RESUME_WORDS] and len(x) >= i + a + RESUME_WORDS:
                break
        else:
            break
        agree = sum(v == w for v, w in zip(x[i:i + a], y[j:j + b])) if a == b else 0
        i, j, same, edits = i + a, j + b, same + agree, edits + max(a, b) - agree
    return best[1:]


def align_chain(x: list[int], y: list[int], anchors: list[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Passages along a chain as ``(x start, x end, y start, y end, words that agree)``."""
    found, reached = [], (-1, -1)
    for i, j in anchors:
        if i < reached[0] or j < reached[1]:
            continue
        back_x, back_y, before = _follow(x[:i][::-1], y[:j][::-1], 0, 0)
        end_x, end_y, after = _follow(x, y, i, j)
        found.append((i - back_x, end_x, j - back_y, end_y, before + after))
        reached = (end_x, end_y)
    return found


def _slice(words: Column, start: Column, end: Column) -> Column:
    """Words ``start`` to ``end`` of packed 32-bit word hashes."""
    return F.substring(words, start * 4 + 1, (end - start) * 4)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    ``docs`` needs ``doc_id`` and ``text``; null and short texts have no passages, and rows
    without an identifier are left out.  Returns one row for each passage: ``doc_id, start_word,
    end_word`` (end exclusive), the same place in the document ``match_id`` as ``match_start,
    match_end``, and ``same_words``.  Each document that shares a passage appears, the first
    of them as ``match_id``.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def seeds_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), DOCS_TOGETHER):
                part = batch.iloc[start:start + DOCS_TOGETHER].sort_values("doc_id", kind="stable")
                found = [text_seeds(words) for words in word_hashes(part.text.tolist())]
                key, at = (np.concatenate(x) for x in zip(*found))
                doc = np.repeat(part.doc_id.to_numpy(), [len(f[0]) for f in found])
                order = np.argsort(key, kind="stable")
                key, doc, at = key[order], doc[order], at[order]
                # Where a text repeats a line over and over, one seed of each stretch is enough to align it.
                stretch = at // MIN_WORDS
                again = (key[1:] == key[:-1]) & (doc[1:] == doc[:-1]) & (stretch[1:] == stretch[:-1])
                key, doc, at = (x[np.append(True, ~again)[:len(x)]] for x in (key, doc, at))
                match, match_at = first_holders(key, doc, at)
                settled = match != doc
                # Matches found here go on by document, not by seed, so a common seed burdens no single task.
                yield pd.DataFrame({"deal": np.where(settled, doc, key), "key": key, "doc_id": doc, "at": at,
                                    "match_id": np.where(settled, match, 0), "match_at": np.where(settled, match_at, -1)})

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if batch.empty:
                continue
            settled = batch.match_at >= 0
            open_rows = batch[~settled]
            key, doc, at = (open_rows[c].to_numpy() for c in ("key", "doc_id", "at"))
            if len(key):
                if last is not None:
                    key, doc, at = (np.append(a, b) for a, b in zip(last, (key, doc, at)))
                match_id, match_at = first_holders(key, doc, at)
                last = key[-1:], match_id[-1:], match_at[-1:]
                found = pd.DataFrame({"doc_id": doc, "match_id": match_id, "at": at, "match_at": match_at, "pair": (key & 1) == 1})
                yield found[doc != match_id]
            done = batch[settled]
            yield done[["doc_id", "match_id", "at", "match_at"]].assign(pair=(done.key & 1) == 1)

    seeds = docs.mapInPandas(seeds_of, "deal long, key long, doc_id long, at int, match_id long, match_at int")
    matches = (seeds.repartition("deal").sortWithinPartitions("key", "doc_id", "at")
               .mapInPandas(match, "doc_id long, match_id long, at int, match_at int, pair boolean"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in _with_end(batches):
            rows = batch if held is None else held if batch is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            doc, match = rows.doc_id.to_numpy(), rows.match_id.to_numpy()
            starts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (match[1:] != match[:-1])))
            ends = np.append(starts[1:], len(rows))
            if batch is not None:
                held, starts, ends = rows.iloc[starts[-1]:], starts[:-1], ends[:-1]
            at, match_at, pair, out = rows["at"].to_numpy(), rows.match_at.to_numpy(), rows.pair.to_numpy(), []
            for a, b in zip(starts, ends):
                if b - a < 2 and not pair[a]:
                    continue
                # A seed may match by itself and in a pair; a pair is a chain of two by itself.
                places = list(zip(at[a:b].tolist(), match_at[a:b].tolist()))
                paired = {p for p, is_pair in zip(places, pair[a:b]) if is_pair}
                x, y = zip(*dict.fromkeys(places))
                out += [(doc[a], match[a], [x[k] for k in c], [y[k] for k in c]) for c in best_chains(x, y)
                        if len(c) > 1 or (x[c[0]], y[c[0]]) in paired]
            yield pd.DataFrame(out, columns=["doc_id", "match_id", "x", "y"])

    chains = written(matches.repartition("doc_id").sortWithinPartitions("doc_id", "match_id", "at", "match_at")
                     .mapInPandas(chain, "doc_id long, match_id long, x array<int>, y array<int>"), "chains")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "words": [
                w.astype(np.uint32).tobytes() for w in word_hashes(batch.text.tolist())]})

    needed = chains.select("doc_id").union(chains.select("match_id")).distinct()
    words = written(docs.join(needed, "doc_id").select("doc_id", "text").mapInPandas(pack, "doc_id long, words binary"),
                    "passage-words")
    own = words.select("doc_id", F.col("words").alias("own"))
    other = words.select(F.col("doc_id").alias("match_id"), F.col("words").alias("other"))
    size = lambda column: (F.octet_length(column) / 4).cast("int")
    from_x, from_y = F.greatest(F.lit(0), F.col("x")[0] - MARGIN), F.greatest(F.lit(0), F.col("y")[0] - MARGIN)
    to_x = F.least(size("own"), F.element_at("x", -1) + MARGIN + SEED_WORDS)
    to_y = F.least(size("other"), F.element_at("y", -1) + MARGIN + SEED_WORDS)
    cut = (chains.join(own, "doc_id").withColumn("from_x", from_x).withColumn("own", _slice(F.col("own"), from_x, to_x))
           .join(other, "match_id").withColumn("from_y", from_y).withColumn("other", _slice(F.col("other"), from_y, to_y))
           .select("doc_id", "match_id", "x", "y", "from_x", "from_y", "own", "other"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, match_id, x, y, from_x, from_y, own, other in batch.itertuples(index=False, name=None):
                anchors = list(zip((x - from_x).tolist(), (y - from_y).tolist()))
                for a, b, c, d, same in align_chain(np.frombuffer(own, np.uint32).tolist(),
                                                    np.frombuffer(other, np.uint32).tolist(), anchors):
                    if b - a >= min_words and same >= min_identity * max(b - a, d - c):
                        out.append((doc_id, a + from_x, b + from_x, match_id, c + from_y, d + from_y, same))
            yield pd.DataFrame(out, columns=["doc_id", "start_word", "end_word", "match_id", "match_start", "match_end", "same_words"])

    return cut.mapInPandas(align, "doc_id long, start_word int, end_word int, match_id long, match_start int,"
                                  " match_end int, same_words int").distinct()


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The batches, then ``None``."""
    yield from batches
    yield None
