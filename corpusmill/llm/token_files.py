"""Token-id files that give back single documents without reading the rest.

A file holds one zstandard frame per document, in ascending id order, and ends
with a seek table. A frame decompresses to the document's token ids as
little-endian unsigned 32-bit integers. The seek table is itself a skippable
zstandard frame, so standard tools read the file as the ids of all its documents:

- header: magic number 0x184D2A5E and the length of the rest, 4 bytes each;
- per frame: document id (8 bytes, signed; the least value stands for null),
  compressed length, number of ids and CRC-32 of the ids (4 bytes each);
- footer: number of frames (8 bytes) and the magic number 0x8F92EAB1 (4 bytes).
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.common import stored
from corpusmill.session import fresh_dir

ENTRY = np.dtype([("id", "<i8"), ("length", "<u4"), ("tokens", "<u4"), ("crc32", "<u4")])
HEADER = np.dtype([("magic", "<u4"), ("length", "<u4")])
FOOTER = np.dtype([("frames", "<u8"), ("magic", "<u4")])
TABLE_MAGIC, END_MAGIC = 0x184D2A5E, 0x8F92EAB1
NULL_ID = -2**63
#: Encoded words that each Python worker remembers; it forgets all after a text of over ``LONG_TEXT``
#: characters, whose words may themselves be very long.
KEPT_WORDS, LONG_TEXT = 400_000, 10_000_000


def _open(path: str):
    """The file system of a shared folder, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))


class _Letters(dict):
    """Each letter's form in the vocabulary, by code point; ``\0`` if it isn't a piece of its own kind."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = form = pieces[0][0] if len(pieces) == 1 else "\0"
        return form


class WordEncoder(dict):
    """The ids of every word met so far; a new word is encoded when it is looked up.

    The tokenizer must cut texts at white space and where letters meet other
    characters, and treat capital A to Z like small letters.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.letters = self.tokenizer.model, _Letters(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        """Most words are letters and perhaps a full stop or comma, which need only the model.

        That holds if every letter is one letter to the tokenizer too: where one leaves a mark
        behind, the tokenizer joins it with the punctuation.
        """
        stem = word.rstrip(".,")
        plain = stem.lower() if stem.isascii() else stem
        form = stem.translate(self.letters) if stem.isalpha() and is_normalized("NFC", stem) else "\0"
        if "\0" in form:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif plain != word:
            ids = self[plain] + self[word[len(stem):]]
        else:
            ids = array("I", [t.id for t in self.model.tokenize(form)]).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        ids = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self) > KEPT_WORDS or len(text) > LONG_TEXT:
            self.clear()
        return ids


def encode_frames(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: id, number of ids, their CRC-32 and the compressed frame."""
    # Workers keep the broadcast value between tasks, and with it the words they have met.
    shared = docs.sparkSession.sparkContext.broadcast({"json": tokenizer_json})
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, pack = shared.value, zstandard.ZstdCompressor(level=3).compress
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["json"])
        for batch in batches:
            texts = (state["encoder"].encode(t.as_py() or "") + end for t in batch.column("text"))
            rows = [(len(ids) // 4, zlib.crc32(ids), pack(ids)) for ids in texts]
            tokens, crcs, frames = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(tokens, pa.int64()), pa.array(crcs, pa.int64()), pa.array(frames, pa.binary())],
                names=["id", "tokens", "crc32", "frame"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "id bigint, tokens bigint, crc32 bigint, frame binary"))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 2, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids to files in id order.

    Returns one row per file: its path, number of documents and of ids, and
    ``start``, the number of ids in all files before it. Only listed files count:
    a task that fails and runs again writes a new file, and the old one is
    ignored. The tokenizer must cut texts at white space and where letters meet other
    characters (see ``WordEncoder``). A null text is encoded as an empty one. Null ids come first, and
    rows that repeat an id each get a frame. An empty table gives no file.
    ``folder`` defaults to a new one under the shared checkpoint folder.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        frames = stored(encode_frames(docs, f.read(), end_id, id_col, text_col), "token-frames")
    folder = folder or fresh_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, table = f"{uuid.uuid4().hex}.tokens", []
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for i, tokens, crc, frame in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(frame)
                    table.append((NULL_ID if i is None else i, len(frame), tokens, crc))
            entries = np.array(table, ENTRY)
            out.write(np.array((TABLE_MAGIC, entries.nbytes + FOOTER.itemsize), HEADER).tobytes())
            out.write(entries.tobytes())
            out.write(np.array((len(entries), END_MAGIC), FOOTER).tobytes())
        if table:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": f"{folder}/{name}",
                                               "docs": len(table), "tokens": int(entries["tokens"].sum(dtype=np.int64))}])

    order = [F.col("id").asc_nulls_first(), "crc32", "tokens"]
    files = stored(frames.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(write, "part bigint, path string, docs bigint, tokens bigint"), "token-file-list")
    # One row per file, as many as write tasks.
    rows = files.orderBy("part").collect()
    starts = accumulate([0, *(r.tokens for r in rows)])
    return docs.sparkSession.createDataFrame([(r.path, r.docs, r.tokens, s) for r, s in zip(rows, starts)],
                                             "path string, docs bigint, tokens bigint, start bigint")


def read_seek_table(file) -> np.ndarray:
    """The seek table of an open token file."""
    size = file.size()
    frames, magic = np.frombuffer(file.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0].tolist()
    if magic != END_MAGIC:
        raise ValueError("not a complete token file")
    length = frames * ENTRY.itemsize
    return np.frombuffer(file.read_at(length, size - FOOTER.itemsize - length), ENTRY)


def read_documents(path: str, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(id, ids before it in the file, its ids) of the wanted documents, or of all.

    Only the frames of wanted documents are read and decompressed. A frame whose
    ids don't match their checksum raises ValueError.
    """
    system, name = _open(path)
    with system.open_input_file(name) as file:
        unpack, at, start = zstandard.ZstdDecompressor().decompress, 0, 0
        for i, length, tokens, crc in read_seek_table(file).tolist():
            i = None if i == NULL_ID else i
            if wanted is None or i in wanted:
                ids = unpack(file.read_at(length, at), max_output_size=4 * tokens)
                if zlib.crc32(ids) != crc:
                    raise ValueError(f"damaged frame of document {i} in {path}")
                yield i, start, ids
            at, start = at + length, start + tokens


def read_token_files(spark: SparkSession, files: DataFrame, wanted: set[int | None] | None = None) -> DataFrame:
    """The documents in the listed files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows, held = [], 0
                for i, start, ids in read_documents(path, wanted):
                    rows.append((i, offset + start, ids))
                    held += len(ids)
                    if held > 8_000_000:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                          names=["doc_id", "start", "ids"])

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, ids binary")
