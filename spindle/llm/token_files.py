"""Token files: a corpus as binary token ids, readable document by document.

Each file is a series of independent zstandard frames, one per document,
ending in a seek table. All of it is plain zstandard: the table and the
separators between frames are skippable frames, so ``zstd -d`` gives all ids
of a file. Integers are little-endian unless said otherwise.

    frame      ids of one document, 2 or 4 bytes each, with the checksum of
               the zstandard format
    separator  an empty skippable frame (8 bytes) after every frame
    table      a skippable frame with an entry for each document: id (8
               bytes; the smallest number for null), size of its frame (4),
               number of ids (4), CRC-32 of the ids as 4-byte integers (4)
    trailer    the table's last 16 bytes: number of documents (4), bytes per
               id (4), number of ids in the file (8, big-endian)

Files are in the order of their names; documents ascend over all files.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.piece_store import PieceStore
from spindle.llm.text_arrays import chunks
from spindle.session import output_dir
from spindle.sources.readers import read_table

SEPARATOR = b"P*M\x18\0\0\0\0"
TABLE_MAGIC = b"^*M\x18"
ENTRY = np.dtype([("doc_id", "<i8"), ("size", "<u4"), ("n_tokens", "<u4"), ("crc32", "<u4")])
TRAILER = 16
NULL_ID = -(1 << 63)

_OPEN: dict[str, PieceStore] = {}

TOKENIZER_FILE = "byte_bpe_50k.json"


def piece_ids(tokenizer: str) -> PieceStore:
    """The ids that a tokenizer (its JSON text) gives to pieces of text. It
    must be a byte-level one without normalizer, which never merges across
    pieces. Strings of special tokens count as ordinary text."""
    if tokenizer not in _OPEN:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        model.encode_special_tokens = True
        _OPEN[tokenizer] = PieceStore(lambda found, _: [x.ids for x in model.encode_batch_fast(
            [piece.decode() for piece in found], add_special_tokens=False)])
    return _OPEN[tokenizer]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      file_text_bytes: int = 32 << 20) -> None:
    """Encode ``text`` with a tokenizer, append ``end_id`` to each document,
    and write token files in ascending ``doc_id`` order to a new folder.

    A null text counts as empty and gives the end id alone; null ids come
    first; rows with equal ids are ordered by text. An empty table writes no
    file. ``file_text_bytes`` sets how much text goes to a file, and so how
    much a task holds.
    """
    size = docs.select(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    width = 2 if max(end_id, highest_id(tokenizer)) < 1 << 16 else 4

    def frames(batches):
        store, entries = piece_ids(tokenizer), []
        press = zstandard.ZstdCompressor(level=3, write_checksum=True)
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(NULL_ID).to_pylist()
            for chunk in chunks(batch.column("text")):
                ids, offsets = store.encode(chunk)
                out = []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    doc = np.append(ids[a:b], end_id).astype("<u4")
                    out.append(press.compress(doc.astype(f"<u{width}").tobytes()))
                    entries.append((doc_ids[chunk.row + i], len(out[-1]), len(doc), zlib.crc32(doc)))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
        if entries:
            table = np.array(entries, ENTRY)
            total = int(table["n_tokens"].sum(dtype=np.int64))
            body = (table.tobytes() + np.array([len(table), width], "<u4").tobytes()
                    + total.to_bytes(8, "big"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TABLE_MAGIC + len(body).to_bytes(4, "little") + body], pa.binary())],
                names=["value"])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(max(1, -(-size // file_text_bytes)), "doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(frames, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("lineSep", SEPARATOR.decode()).text(path))


def highest_id(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer).get_vocab_size() - 1


def seek_table(content: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Entries of a token file, where each frame starts, and bytes per id."""
    end = len(content) - len(SEPARATOR) - TRAILER
    n, width = np.frombuffer(content, "<u4", 2, end).tolist()
    table = np.frombuffer(content, ENTRY, n, end - n * ENTRY.itemsize)
    sizes = table["size"].astype(np.int64) + len(SEPARATOR)
    return table, np.cumsum(sizes) - sizes, width


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of token files, or those asked for: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` as
    4-byte integers and their ``ids_crc32``.

    Only frames of the documents asked for are decompressed. A frame that
    fails its checksum stops the read.
    """
    wanted = None if doc_ids is None else np.array(doc_ids, np.int64)

    def documents(batches):
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for name, first, content in zip(*(batch.column(c) for c in ("name", "first", "content"))):
                content = content.as_buffer()
                table, starts, width = seek_table(content)
                before = first.as_py() + np.cumsum(table["n_tokens"], dtype=np.int64) - table["n_tokens"]
                rows = np.arange(len(table))
                if wanted is not None:
                    rows = np.flatnonzero(np.isin(table["doc_id"], wanted))
                for low in range(0, len(rows), 1000):
                    out = {"doc_id": [], "start": [], "n_tokens": [], "ids": [], "ids_crc32": []}
                    for i in rows[low:low + 1000].tolist():
                        frame = content.slice(int(starts[i]), int(table["size"][i]))
                        ids = np.frombuffer(expand.decompress(frame), f"<u{width}").astype("<u4")
                        crc = zlib.crc32(ids)
                        if crc != table["crc32"][i] or len(ids) != table["n_tokens"][i]:
                            raise ValueError(f"document {table['doc_id'][i]} in {name} is damaged")
                        doc_id = int(table["doc_id"][i])
                        for key, value in zip(out, (None if doc_id == NULL_ID else doc_id, int(before[i]),
                                                    len(ids), ids.tobytes(), crc)):
                            out[key].append(value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items()],
                        names=list(out))

    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (spark.read.schema(schema).format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select(F.regexp_extract("path", "[^/]+$", 0).alias("name"), "content"))
    # One row per file: its share of the running total.
    total = F.conv(F.hex(F.expr(f"substring(content, -{len(SEPARATOR) + 8}, 8)")), 16, 10).cast("long")
    # Spark pads part numbers to five digits only, so names don't sort as text.
    part = F.regexp_extract("name", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(part, "name").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (files.select("name", total.alias("total"))
              .select("name", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first")))
    return files.join(F.broadcast(firsts), "name").select("name", "first", "content").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")


def run_token_files(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each from what the
    files hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = out or output_dir(spark, "token-files")
    write_token_files(read_table(spark, table_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).drop("ids")
