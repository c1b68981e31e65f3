"""Token ids in seekable zstandard files.

A file holds one zstandard frame for each document, in ascending order of doc_id, so a reader
decompresses only the documents it asks for; a plain zstandard decoder sees all ids as one run of
little-endian unsigned 32-bit integers. Two skippable frames follow: the documents' ids, and the
seek table of the zstandard seekable format, with the compressed size, the plain size and a checksum
(the low half of XXH64 of the plain bytes) of every frame.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from credence.llm.steps import written
from credence.session import fresh_folder

END_ID = 2
LEVEL = 1
CACHED_WORDS = 600_000
LONGEST_CACHED = 64
# Letters before this code point have no form that joins with a neighbour.
LATIN_END = 0x250

_SKIPPABLE_IDS, _SKIPPABLE_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
_NO_ID = -2 ** 63
_MANIFEST = "file string, first_id bigint, n_documents bigint, n_tokens bigint"
_READ = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class Encoder:
    """Encodes texts word by word and remembers words, for a tokenizer that drops white space and
    lower-cases, and splits letters from punctuation before it merges anything.

    Such a tokenizer leaves a word of small Latin letters whole and unchanged, so its merging model gets
    the word directly, in the spelling that the tokenizer would give it. All other words pass through the
    whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        letters = [c for c in map(chr, range(LATIN_END)) if c.isalpha() and tokenizer.normalizer.normalize_str(c) == c]
        self.spelling = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
        self.letters = frozenset(letters)
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.words = {"": b""}

    def _ids(self, word: str) -> bytes:
        """The ids of a word as bytes. Latin letters, also before punctuation, share those of their small form.

        The tokenizer looks for control tokens such as ``<|endoftext|>`` before it lower-cases, so all
        other words reach it with their capitals.
        """
        known = self.words.get(word)
        if known is not None:
            return known
        stem = word.rstrip(punctuation)
        small = stem.lower()
        if small and (small.isascii() and small.isalpha() or self.letters.issuperset(small)):
            ids = self.words.get(small)
            if ids is None:
                spelled = small if small.isascii() else small.translate(self.spelling)
                ids = b"".join([self.packed[token.id] for token in self.model.tokenize(spelled)])
                if len(small) <= LONGEST_CACHED:
                    self.words[small] = ids
            if stem != word:
                ids += self._ids(word[len(stem):])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST_CACHED:
            self.words[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text and its end, as little-endian unsigned 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        parts = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.words.get, parts))
        if None in found:
            found = [self._ids(word) if ids is None else ids for word, ids in zip(parts, found)]
        return b"".join(found) + END_ID.to_bytes(4, "little")


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """A Python worker keeps its encoder, and the words it has met, from one task to the next."""
    return Encoder(Tokenizer.from_str(vocabulary))


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and plain path of a URI (or local path) that tasks can write to."""
    return pyarrow.fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


class TokenFileWriter:
    """Writes one file; nothing refers to it until its name is in the manifest."""

    def __init__(self, stream):
        self.stream, self.entries, self.ids = stream, [], []
        self.packer = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        packed = self.packer.compress(ids)
        self.stream.write(packed)
        self.entries.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.ids.append(_NO_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        table = np.array(self.entries, _ENTRY).tobytes()
        self.stream.write(struct.pack("<II", _SKIPPABLE_IDS, len(ids)) + ids)
        self.stream.write(struct.pack("<II", _SKIPPABLE_TABLE, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.entries), 0x80, _SEEKABLE))


class TokenFile:
    """Reads one file; only the seek table and the frames asked for are read."""

    def __init__(self, stream, size: int):
        self.stream = stream
        stream.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != _SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        stream.seek(size - 9 - 12 * n - 8 - 8 * n)
        self.doc_ids = np.frombuffer(stream.read(8 * n), "<i8")
        stream.seek(8, io.SEEK_CUR)
        self.table = np.frombuffer(stream.read(12 * n), _ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def frame(self, place: int) -> bytes:
        """The ids of the document at a place, as bytes, after checking them."""
        self.stream.seek(int(self.starts[place]))
        ids = self.unpacker.decompress(self.stream.read(int(self.table["packed"][place])))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.table["check"][place]:
            raise ValueError(f"document {self.doc_ids[place]} is damaged")
        return ids

    def documents(self, wanted: list[int]) -> dict[int, np.ndarray]:
        """The ids of the wanted documents that the file has."""
        places = np.flatnonzero(np.isin(self.doc_ids, wanted))
        return {int(self.doc_ids[i]): np.frombuffer(self.frame(i), "<u4") for i in places}


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write the files; returns the manifest.

    The manifest has a row (file, first_id, n_documents, n_tokens) for each file. Rows are spread by
    ranges of doc_id and sorted, so the files in order of ``first_id`` hold all documents in
    ascending order. A NULL text is empty, a NULL doc_id comes first, and rows that share a doc_id
    lie together. A repeated task writes a new file, and only the manifest's files count.
    ``path`` must be a folder that all executors can write to.
    """
    path = path or fresh_folder(docs.sparkSession, "token_files")
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n_tokens = None, None, 0
        for batch in batches:
            if writer is None and len(batch):
                encoder = _encoder(vocabulary.value)
                files, folder = _file_system(path)
                files.create_dir(folder, recursive=True)
                name = f"{uuid.uuid4().hex}.ids.zst"
                stream = files.open_output_stream(f"{folder}/{name}", compression=None)
                writer = TokenFileWriter(stream)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py())
                writer.add(doc_id, ids)
                n_tokens += len(ids) // 4
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.record_batch([[f"{path}/{name}"], [writer.ids[0]], [len(writer.ids)], [n_tokens]],
                                  ["file", "first_id", "n_documents", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spread = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(spread.mapInArrow(write, _MANIFEST), "token_manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) for every document in the files of a manifest.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the CRC-32 of its ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(column.to_pylist() for column in batch.columns)):
                files, name = _file_system(path)
                with files.open_input_file(name) as stream:
                    found = TokenFile(stream, stream.size())
                    checks = [zlib.crc32(found.frame(i)) for i in range(len(found.doc_ids))]
                counts = found.table["plain"].astype(np.int64) // 4
                yield pa.record_batch([found.doc_ids.astype(np.int64), before + np.cumsum(counts) - counts, counts,
                                       np.array(checks, np.int64)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    rows = starts.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(read, _READ)
    return rows.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
