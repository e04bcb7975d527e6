"""Token ids as length-delimited binary records with an offset index.

A data file is a sequence of records, each framed as

* length of the payload, unsigned 64-bit;
* masked checksum of those eight bytes, unsigned 32-bit;
* payload;
* masked checksum of the payload, unsigned 32-bit;

all little-endian.  The checksum is CRC-32, rotated and shifted by a constant
so that checksums of data that holds checksums stay sound.  A payload is the
byte width of an id (plus 128 if the document has no id), the document's id
as a signed 64-bit number, and the token ids.  Beside each data file lies an
index: the offset of every record, unsigned 64-bit, for reads in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from stationflow.llm.common import BATCH_ROWS, small_batches, stored
from stationflow.session import read_table, run_dir

END_ID = 2
#: Distinct words whose ids a Python worker keeps at once, twice over.
_REMEMBERED = 1_000_000
_HEAD, _CHECK, _DOC = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<Bq")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = _HEAD.pack(len(payload))
    return b"".join((head, _CHECK.pack(masked_checksum(head)), payload, _CHECK.pack(masked_checksum(payload))))


def read_frame(stream) -> bytes | None:
    """The next payload of a stream, or None at its end; ValueError if damaged."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != _CHECK.unpack(head[8:])[0]:
        raise ValueError("damaged record length")
    size = _HEAD.unpack(head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked_checksum(body[:size]) != _CHECK.unpack(body[size:])[0]:
        raise ValueError("damaged record")
    return body[:size]


def pack_document(doc_id: int | None, width: int, ids: bytes) -> bytes:
    """A document's payload; ``ids`` take ``width`` bytes each."""
    return _DOC.pack(width | (doc_id is None) << 7, doc_id or 0) + ids


def unpack_document(payload: bytes) -> tuple[int | None, np.ndarray]:
    kind, doc_id = _DOC.unpack_from(payload)
    return None if kind > 127 else doc_id, np.frombuffer(payload, f"<u{kind & 127}", offset=_DOC.size)


class WordIds(dict):
    """Token ids, as bytes, of words; a word is encoded when it is first met.

    Right for tokenizers that encode words apart by white space one by one,
    such as BPE with word ends.  Of the words met before the last time the
    table was full, those in use since then stay.
    """

    def __init__(self, model: str):
        self.tokenizer, self.older = Tokenizer.from_str(model), {}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def __missing__(self, word: bytes) -> bytes:
        coded = self.older.get(word)
        if coded is None:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            coded = np.array(ids, f"<u{self.width}").tobytes()
        if len(self) >= _REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = coded
        return coded


@lru_cache(maxsize=1)
def word_ids(model: str) -> WordIds:
    """The table of a tokenizer, shared by all tasks of a Python worker."""
    return WordIds(model)


def write_records(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them in ascending order of id.

    Returns the files: part (their order), path, start (ids in all earlier
    files), tokens and records.  A null text counts as empty and gives the
    end id alone; rows that repeat an id are written in order of their text.
    Files carry names of their own per attempt, so a repeated task leaves
    none half written in the result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    folder = run_dir(spark, "token_records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(model)
        width, end = ids.width, end_id.to_bytes(ids.width, "little")
        system, at = fs.FileSystem.from_uri(folder)
        system.create_dir(at)
        name = uuid.uuid4().hex
        offsets, tokens = [0], 0
        with system.open_output_stream(f"{at}/{name}.records", buffer_size=1 << 20) as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                    coded = b"".join(map(ids.__getitem__, (text or b"").split())) + end
                    record = frame(pack_document(doc_id, width, coded))
                    out.write(record)
                    offsets.append(offsets[-1] + len(record))
                    tokens += len(coded) // width
        with system.open_output_stream(f"{at}/{name}.index") as out:
            out.write(np.array(offsets[:-1], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "tokens": [tokens], "records": [len(offsets) - 1]}
        )

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    files = stored(ordered.mapInArrow(write, "part long, path string, tokens long, records long"), "token_files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start")
    return files.select("part", "path", start, "tokens", "records")


def read_records(files: DataFrame) -> DataFrame:
    """Every record of the files that ``write_records`` returned: doc_id,
    start (ids before the record), n_tokens and ids_crc32 (CRC-32 of its ids
    as little-endian unsigned 32-bit numbers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for url, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, path = fs.FileSystem.from_uri(url)
                rows = []
                with system.open_input_stream(f"{path}.records", buffer_size=1 << 20) as stream:
                    while (payload := read_frame(stream)) is not None:
                        doc_id, ids = unpack_document(payload)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10 * BATCH_ROWS:
                            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records and report what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    return read_records(write_records(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir)))
