"""Token ids in length-delimited binary records with a separate offset index.

A record file is a run of frames, one per document in ascending id order::

    length   8 bytes, little-endian: bytes of the payload
    check    4 bytes: masked CRC-32 of the length field
    payload  token ids as little-endian unsigned integers of ``width`` bytes
    check    4 bytes: masked CRC-32 of the payload

Its index has 16 bytes per frame, the document id and the frame's offset, so a
trainer can read frames in any order. A manifest table lists the files that were
completed; files of lost or repeated task attempts are in no manifest.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.common import PIECE_BYTES, Workspace, pieces

HEAD, CHECK, ENTRY = "<Q", "<I", "<qQ"
HEAD_SIZE, CHECK_SIZE, ENTRY_SIZE = map(struct.calcsize, (HEAD, CHECK, ENTRY))
NO_ID = -(1 << 63)  # stands for a null id in the index
MANIFEST = "part INT, records STRING, index STRING, width INT, n_docs BIGINT, n_tokens BIGINT"
CHUNK = re.compile("[ \n]+[^ \n]*|[^ \n]+")
OTHER_WHITE = "\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
TABLE_SIZE = 500_000  # distinct chunks held at a time; a full table is started anew


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def masked_crc(data: bytes) -> bytes:
    """CRC-32 turned by 15 bits plus a constant, so that checks of data that holds checks stay sound."""
    crc = zlib.crc32(data)
    return struct.pack(CHECK, ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def arrow_address(folder: str) -> str:
    """The folder as pyarrow names it: Hadoop calls S3 stores ``s3a`` or ``s3n``."""
    return re.sub("^s3[an]://", "s3://", folder)


def open_folder(folder: str):
    """The file system that holds a path or address, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_address(folder))


def read_checked(stream, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size or stream.read(CHECK_SIZE) != masked_crc(data):
        raise ValueError("a record is damaged")
    return data


def read_frame(stream, width: int) -> np.ndarray:
    """Token ids of the frame at the stream's position."""
    payload = read_checked(stream, struct.unpack(HEAD, read_checked(stream, HEAD_SIZE))[0])
    return np.frombuffer(payload, f"<u{width}").astype("<u4")


class ByteTokenizer:
    """Encodes texts with the tokenizers library, each distinct chunk once.

    Byte-level tokenizers split texts before white space that follows other
    characters, so such chunks are encoded on their own. Texts with white space
    other than spaces and line breaks, and all texts of other tokenizers, are
    encoded whole.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        before = spec.get("pre_tokenizer") or {}
        self.by_chunk = (before.get("type") == "ByteLevel" and before.get("use_regex") is True
                         and not before.get("add_prefix_space") and not spec.get("normalizer")
                         and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                     for t in spec.get("added_tokens", [])))
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.width = 2 if max(self.library.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        # Byte-level tokens are written with one character for each byte that they stand for.
        self.token_bytes = np.array([len(self.library.id_to_token(i) or "") for i in range(self.library.get_vocab_size())])
        self.table: dict[str, bytes] = {}

    def _encode_joined(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, from encoding them in a row; every chunk must begin, and none end, with white space."""
        if not chunks:
            return []
        ids = np.array(self.library.encode_batch_fast(["".join(chunks)], add_special_tokens=False)[0].ids)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(c.encode()) for c in chunks])) + 1
        packed, ends = ids.astype(f"<u{self.width}").tobytes(), (ends * self.width).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, f"<u{self.width}").tobytes()
                for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed in ``width`` bytes each."""
        cut = [CHUNK.findall(t) if self.by_chunk and not any(c in t for c in OTHER_WHITE) else None for t in texts]
        if len(self.table) > TABLE_SIZE:
            self.table = {}
        new = set().union(*[c for c in cut if c]) - self.table.keys()
        words = [c for c in new if c[0] in " \n" and c[-1] not in " \n"]
        self.table.update(zip(words, self._encode_joined(words)))
        rest = list(new.difference(words))
        self.table.update(zip(rest, self._encode(rest)))
        whole = iter(self._encode([t for t, c in zip(texts, cut) if c is None]))
        return [next(whole) if c is None else b"".join(map(self.table.__getitem__, c)) for c in cut]


@lru_cache(maxsize=1)
def shared_tokenizer(path: str, end_id: int) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks find the chunks of earlier ones encoded."""
    return ByteTokenizer(path, end_id)


def write_records(docs: DataFrame, folder: str, ws: Workspace, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text, close it with ``end_id``, write record files under ``folder`` and return their manifest.

    ``folder`` is a path or address that pyarrow opens on every executor. A null
    text is an empty sequence with only the end id. Rows are sorted by id (null
    first) and then by text, so repeated ids have a fixed order too.
    """
    path = tokenizer_path or default_tokenizer()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batch = next(batches, None)
        if batch is None:
            return
        tokenizer = shared_tokenizer(path, end_id)
        end = end_id.to_bytes(tokenizer.width, "little")
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        offset = n_docs = n_bytes = 0
        with store.open_output_stream(f"{root}/{name}.records") as records, \
                store.open_output_stream(f"{root}/{name}.index") as index:
            while batch is not None:
                for piece in pieces(batch, "text"):
                    ids = piece.column("id").to_pylist()
                    for doc_id, body in zip(ids, tokenizer.encode(piece.column("text").to_pylist())):
                        payload = body + end
                        head = struct.pack(HEAD, len(payload))
                        records.write(b"".join((head, masked_crc(head), payload, masked_crc(payload))))
                        index.write(struct.pack(ENTRY, NO_ID if doc_id is None else doc_id, offset))
                        offset += HEAD_SIZE + 2 * CHECK_SIZE + len(payload)
                        n_docs, n_bytes = n_docs + 1, n_bytes + len(payload)
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "records": [f"{name}.records"], "index": [f"{name}.index"],
            "width": pa.array([tokenizer.width], pa.int32()), "n_docs": [n_docs], "n_tokens": [n_bytes // tokenizer.width]})

    return ws.save(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, MANIFEST), "manifest")


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """``(id, start, ids BINARY)`` of every record; raises if a checksum fails or an offset is wrong.

    ``start`` counts the ids of all records before; ``ids`` are little-endian
    unsigned 32-bit integers. The window over the manifest sees one row per file.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = "id BIGINT, start BIGINT, ids BINARY"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, starts, tokens = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                               pa.array(tokens, pa.binary())], names=["id", "start", "ids"])

        for batch in batches:
            for file in batch.to_pylist():
                start, rows, held, position = file["start"], [], 0, 0
                with store.open_input_stream(f"{root}/{file['records']}", buffer_size=1 << 20) as records, \
                        store.open_input_stream(f"{root}/{file['index']}", buffer_size=1 << 16) as index:
                    for _ in range(file["n_docs"]):
                        doc_id, offset = struct.unpack(ENTRY, index.read(ENTRY_SIZE))
                        if offset != position:
                            raise ValueError("an index does not fit its records")
                        ids = read_frame(records, file["width"])
                        position += HEAD_SIZE + 2 * CHECK_SIZE + len(ids) * file["width"]
                        rows.append((None if doc_id == NO_ID else doc_id, start, ids.tobytes()))
                        start, held = start + len(ids), held + 4 * len(ids)
                        if held > PIECE_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def shuffled_records(manifest: DataFrame, folder: str, seed: int = 0) -> DataFrame:
    """``(id, ids BINARY)`` of every record once, in an order that ``seed`` decides.

    Only index entries are shuffled. Each task then takes its share of them in
    order and fetches the frames by their offsets, from whichever files hold them.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_stream(f"{root}/{file['index']}") as index:
                    while data := index.read(ENTRY_SIZE << 16):
                        found = np.frombuffer(data, "<i8").reshape(-1, 2)
                        yield pa.RecordBatch.from_pydict({
                            "records": [file["records"]] * len(found), "width": pa.array([file["width"]] * len(found), pa.int32()),
                            "part": pa.array([file["part"]] * len(found), pa.int32()), "id": found[:, 0], "offset": found[:, 1]})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name = stream = None
        ids, tokens, held = [], [], 0

        def fetched() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "ids": pa.array(tokens, pa.binary())})

        for batch in batches:
            for entry in batch.to_pylist():
                if entry["records"] != name:
                    if stream:
                        stream.close()
                    name, stream = entry["records"], store.open_input_file(f"{root}/{entry['records']}")
                stream.seek(entry["offset"])
                ids.append(None if entry["id"] == NO_ID else entry["id"])
                tokens.append(read_frame(stream, entry["width"]).tobytes())
                held += len(tokens[-1])
                if held > PIECE_BYTES:
                    yield fetched()
                    ids, tokens, held = [], [], 0
        if stream:
            stream.close()
            yield fetched()

    index = manifest.repartition(max(1, manifest.count())).mapInArrow(
        entries, "records STRING, width INT, part INT, id BIGINT, offset BIGINT")
    order = F.xxhash64(F.lit(seed), "part", "offset")
    return (index.withColumn("place", order).repartitionByRange("place").sortWithinPartitions("place", "part", "offset")
            .mapInArrow(fetch, "id BIGINT, ids BINARY"))
