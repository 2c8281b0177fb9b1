"""Token ids as compressed binary shards.

A shard holds the ids of a run of documents in ascending document order:

* ids are cut into blocks of a fixed number of ids;
* each block is transposed into byte planes (all lowest bytes, then all second bytes, ...)
  and every plane is compressed on its own with zstandard, so that planes that are nearly
  constant cost next to nothing;
* a footer lists the byte length of every plane (the chunk index) and the identifier and
  length of every document, so that a reader can seek to any block.

Layout: ``magic | planes of block 0 | planes of block 1 | ... | footer | footer length | magic``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.llm.storage import open_shard, publish, written
from cargoscope.session import new_work_dir

MAGIC = b"IDPLANE1"
BLOCK_IDS = 65_536
ID_BYTES = 4
END_ID = 1
# Words remembered by each worker; about 150 bytes each.
WORD_CACHE = 1_000_000
# Texts whose words are held at once while tokens are counted.
COUNTED_TEXTS = 250


class SpacedTokenizer:
    """Encodes texts with a ``tokenizers`` file whose pre-tokenizer drops white space.

    In such a vocabulary no token spans white space, so the ids of a text are those of its
    words in turn, and each distinct word is encoded once per worker.
    """

    def __init__(self, path: str, cache_words: int = WORD_CACHE):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._cache_words = cache_words
        self._ids: dict[str, bytes] = {"": b""}
        # Counting keeps no ids, only how many each word has.
        self._sizes: dict[str, int] = {"": 0}
        same = [self._tokenizer.encode(w, add_special_tokens=False).ids for w in ("Shipping", "shipping")]
        self._lower = same[0] == same[1]

    def _learn(self, words: set[str], known: dict[str, bytes] | dict[str, int]) -> None:
        stems = {}
        for word in words:
            # A comma or full stop after a letter always starts a token of its own.
            stem = word[:-1] if word[-1] in ",." and word[-2:-1].lower().isalpha() else word
            stems[word] = stem.lower() if self._lower and stem.isascii() and stem.isalpha() else stem
        fresh = sorted({s for s in stems.values() if s not in known} | {",", "."})
        for start in range(0, len(fresh), 5000):
            part = fresh[start:start + 5000]
            encoded = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part))
            if known is self._sizes:
                known.update(zip(part, counts.tolist()))
                continue
            ids = np.array(encoded.ids, "<u4").tobytes()
            ends = np.cumsum(counts * ID_BYTES).tolist()
            known.update((word, ids[a:b]) for word, a, b in zip(part, [0, *ends], ends))
        for word, stem in stems.items():
            if stem != word:
                known[word] = known[stem] + known[word[-1] if len(stem) < len(word) else ""]

    def _words(self, texts: list[str], known: dict[str, bytes] | dict[str, int]) -> list[list[str]]:
        """The words of each text, all of them in ``known`` afterwards."""
        if len(known) > self._cache_words:
            nothing = known[""]
            known.clear()
            known[""] = nothing
        split = [t.replace("\n", " ").split(" ") for t in texts]
        missing = set().union(*split) - known.keys()
        if missing:
            self._learn(missing, known)
        return split

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split, get = self._words(texts, self._ids), self._ids.__getitem__
        return [b"".join(map(get, words)) for words in split]

    def lengths(self, texts: list[str]) -> list[int]:
        """The number of ids of each text; the ids are not put together."""
        found = []
        for start in range(0, len(texts), COUNTED_TEXTS):
            split, get = self._words(texts[start:start + COUNTED_TEXTS], self._sizes), self._sizes.__getitem__
            found += [sum(map(get, words)) for words in split]
        return found


_TOKENIZERS: dict[str, SpacedTokenizer] = {}


def tokenizer(path: str) -> SpacedTokenizer:
    """One tokenizer for each worker process and file."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = SpacedTokenizer(path)
    return _TOKENIZERS[path]


@dataclass
class ShardWriter:
    """Streams documents into one shard; holds one block of ids at a time."""

    out: BinaryIO
    block_ids: int = BLOCK_IDS
    level: int = 1

    def __post_init__(self):
        self._zstd = zstandard.ZstdCompressor(level=self.level)
        self._rest = bytearray()
        self._planes: list[int] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.out.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // ID_BYTES)
        self._rest += ids
        size = self.block_ids * ID_BYTES
        full = len(self._rest) // size * size
        for start in range(0, full, size):
            self._block(bytes(self._rest[start:start + size]))
        if full:
            del self._rest[:full]

    def _block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES).T
        for plane in planes:
            data = self._zstd.compress(plane.tobytes())
            self.out.write(data)
            self._planes.append(len(data))

    def close(self) -> None:
        if self._rest:
            self._block(bytes(self._rest))
        footer = self._zstd.compress(b"".join([
            struct.pack("<QQQ", self.block_ids, len(self._planes), len(self.doc_ids)),
            np.asarray(self._planes, "<u8").tobytes(), np.asarray(self.doc_ids, "<i8").tobytes(),
            np.asarray(self.lengths, "<u8").tobytes()]))
        self.out.write(footer + struct.pack("<Q", len(footer)) + MAGIC)


class ShardReader:
    """Reads a shard block by block through its chunk index."""

    def __init__(self, source: BinaryIO):
        self._source = source
        size = source.seek(0, 2)
        source.seek(size - 16)
        length, magic = struct.unpack("<Q8s", source.read(16))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        source.seek(size - 16 - length)
        footer = zstandard.ZstdDecompressor().decompress(source.read(length))
        self.block_ids, planes, docs = struct.unpack_from("<QQQ", footer)
        self._planes = np.frombuffer(footer, "<u8", planes, 24)
        self.doc_ids = np.frombuffer(footer, "<i8", docs, 24 + 8 * planes)
        self.lengths = np.frombuffer(footer, "<u8", docs, 24 + 8 * (planes + docs)).astype(np.int64)
        self._starts = len(MAGIC) + np.concatenate([[0], np.cumsum(self._planes)]).astype(np.int64)

    def block(self, number: int) -> bytes:
        """Ids of one block, as written."""
        unzip = zstandard.ZstdDecompressor()
        first = number * ID_BYTES
        self._source.seek(int(self._starts[first]))
        planes = [np.frombuffer(unzip.decompress(self._source.read(int(self._planes[first + k]))), np.uint8)
                  for k in range(ID_BYTES)]
        return np.stack(planes, axis=1).tobytes()

    def documents(self) -> Iterator[tuple[int, bytes]]:
        """Every document's identifier and ids, in order."""
        held, number = bytearray(), 0
        for doc_id, length in zip(self.doc_ids.tolist(), self.lengths.tolist()):
            while len(held) < length * ID_BYTES:
                held += self.block(number)
                number += 1
            yield doc_id, bytes(held[:length * ID_BYTES])
            del held[:length * ID_BYTES]


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` into shards and return their manifest.

    Documents are dealt to shards by ranges of ``doc_id``, so the shards in order of
    ``first_doc`` hold all documents in ascending order.  A null text counts as empty; every
    document ends with ``end_id``; rows without an identifier are left out.  An empty table gives an empty manifest.  The manifest has
    one row for each shard: ``path, first_doc, n_docs, n_tokens, start`` with ``start`` the
    number of ids in earlier shards.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        path = f"{folder}/ids-{TaskContext.get().partitionId():06d}.bin"
        totals = {}

        def fill(out: BinaryIO) -> None:
            writer, encoder, batch = ShardWriter(out), tokenizer(tokenizer_path), first
            while batch is not None:
                for doc_id, ids in zip(batch.doc_id.tolist(), encoder.encode(batch.text.tolist())):
                    writer.add(doc_id, ids + end)
                batch = next(batches, None)
            writer.close()
            totals.update(n_docs=len(writer.doc_ids), n_tokens=sum(writer.lengths))

        publish(path, fill)
        yield pd.DataFrame([{"path": path, "first_doc": int(first.doc_id.iloc[0]), **totals}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .where(F.col("doc_id").isNotNull()).repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    manifest = written(ordered.mapInPandas(write, "path string, first_doc long, n_docs long, n_tokens long"),
                       "token-shards")
    # One row for each shard, not for each document: small enough for one ordered window.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Read shards back: one row for each document with its place and a checksum of its ids.

    Returns ``doc_id, start, n_tokens, ids_crc32``.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch.path, batch.start):
                with open_shard(path) as source:
                    shard = ShardReader(source)
                    sums = [zlib.crc32(ids) for _, ids in shard.documents()]
                    ends = start + np.cumsum(shard.lengths)
                    yield pd.DataFrame({"doc_id": shard.doc_ids, "start": ends - shard.lengths,
                                        "n_tokens": shard.lengths, "ids_crc32": sums})

    spread = manifest.select("path", "start").repartitionByRange(max(1, manifest.count()), "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shard_checksums(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write all documents as token shards in the work folder and report them from the files."""
    folder = new_work_dir(docs.sparkSession, "ids")
    return read_token_shards(write_token_shards(docs, folder, tokenizer_path))
