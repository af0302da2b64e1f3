"""Token ids in seekable zstandard files, one frame for each document.

A file is a sequence of independent frames, so any zstandard decoder reads the
whole of it as one run of little-endian unsigned 32-bit ids.  After the frames
come two skippable frames: the document ids with their numbers of frames, and
the seek table of the seekable format (compressed size, size and 32-bit XXH64
checksum of each frame).  A reader takes the tables from the end of the file
and then decompresses only the documents that it wants.

Spark sorts the documents into ranges of ``doc_id`` and each task writes one
file under a new name.  The manifest, a parquet table written by Spark, lists
the files of the tasks that counted; files of lost tasks are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.tokens import encoder
from cohortlab.session import scratch_path, ship_package

END_ID = 1
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 28  # a longer document takes several frames
NO_ID = -1 << 63  # stands for a null document id


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def file_system(path: str):
    """The file system and plain path of a URI or local path, for use in a task."""
    from pyarrow import fs

    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[5:7] != "//" else path)
    return fs.LocalFileSystem(), path


class TokenFileWriter:
    """Writes documents, each a run of id bytes, to an open binary file."""

    def __init__(self, out):
        import zstandard

        self.out, self.frames, self.docs = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int, ids: bytes) -> None:
        pieces = [ids[i:i + FRAME_BYTES] for i in range(0, len(ids), FRAME_BYTES)] or [b""]
        for piece in pieces:
            frame = self.compressor.compress(piece)
            self.out.write(frame)
            self.frames.append((len(frame), len(piece), _checksum(piece)))
        self.docs.append((doc_id, len(pieces)))

    def finish(self) -> None:
        # The index may outgrow one skippable frame only beyond 2**32 bytes.
        index = b"".join(struct.pack("<qI", NO_ID if d is None else d, n) for d, n in self.docs)
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0x80, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)


def read_file(source, wanted: set[int] | None = None):
    """Yield ``(doc_id, id bytes)`` in file order, of ``wanted`` documents only if given.

    Raises ``ValueError`` when a table or a frame is damaged.
    """
    import zstandard

    size = source.size()
    source.seek(size - 9)
    n_frames, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != FOOTER_MAGIC or flags != 0x80:
        raise ValueError("no seek table at the end of the file")
    source.seek(size - 9 - 12 * n_frames)
    frames = list(struct.iter_unpack("<III", source.read(12 * n_frames)))
    source.seek(sum(f[0] for f in frames))
    magic, length = struct.unpack("<II", source.read(8))
    if magic != INDEX_MAGIC:
        raise ValueError("no document index after the frames")
    docs = list(struct.iter_unpack("<qI", source.read(length)))
    decompressor = zstandard.ZstdDecompressor()
    at, place, k = 0, -1, 0
    for doc_id, n in docs:
        doc_id = None if doc_id == NO_ID else doc_id
        own, k = frames[k:k + n], k + n
        if wanted is None or doc_id in wanted:
            parts, here = [], at
            for packed, length, check in own:
                if place != here:
                    source.seek(here)
                data = decompressor.decompress(source.read(packed), max_output_size=length) if length else source.read(packed)[:0]
                if len(data) != length or _checksum(data) != check:
                    raise ValueError(f"damaged frame of document {doc_id}")
                parts.append(data)
                here = place = here + packed
            yield doc_id, b"".join(parts)
        at += sum(f[0] for f in own)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``doc_id, text`` and write the ids under ``folder`` in ascending ``doc_id``.

    ``folder`` must be a path that all executors share.  Returns the manifest:
    ``file, first_doc, last_doc, n_docs, n_tokens, start`` with ``start`` the
    ids in all files before.  Null and empty texts hold the end id alone,
    repeated ``doc_id`` follow one another, and an empty table writes no file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    end = end_id.to_bytes(4, "little")
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)

    def write(batches):
        import pyarrow as pa

        tokens, out, name = encoder(tokenizer_file), None, f"{uuid.uuid4().hex}.zst"
        first, last, n_docs, n_tokens = None, None, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                if out is None:
                    fs, path = file_system(folder)
                    out = fs.open_output_stream(f"{path}/{name}", compression=None)
                    writer = TokenFileWriter(out)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokens.encode(part["text"].to_pylist())):
                    ids += end
                    writer.add(doc_id, ids)
                    first, last = doc_id if first is None else first, doc_id
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids) // 4
        if out is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "file": [name], "first_doc": pa.array([first], pa.int64()), "last_doc": pa.array([last], pa.int64()),
                "n_docs": pa.array([n_docs], pa.int64()), "n_tokens": pa.array([n_tokens], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(write, "file string, first_doc long, last_doc long, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/manifest"))
    # One row for each file, so a single task can add up the starts.
    before = Window.orderBy("first_doc", "last_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str, doc_ids: list[int] | None = None, keep_ids: bool = True) -> DataFrame:
    """Read documents back: ``doc_id, start, n_tokens, ids_crc32`` and, if kept, ``ids``.

    With ``doc_ids`` only files whose range holds one of them are opened and
    only their frames are decompressed; ``start`` is then null.
    """
    ship_package(manifest.sparkSession)
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        manifest = manifest.where(F.exists(F.array(*[F.lit(d).cast("long") for d in wanted]) if wanted else F.array().cast("array<long>"),
                                           lambda d: d.between(F.col("first_doc"), F.col("last_doc"))))

    def read(batches):
        import pyarrow as pa

        names = ("doc_id", "start", "n_tokens", "ids_crc32", "ids")
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())

        def table(rows):
            columns = {n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, types))}
            return pa.RecordBatch.from_pydict(columns if keep_ids else {k: v for k, v in columns.items() if k != "ids"})

        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                fs, path = file_system(folder)
                with fs.open_input_file(f"{path}/{name}") as source:
                    rows, held = [], 0
                    for doc_id, ids in read_file(source, wanted):
                        n = len(ids) // 4
                        rows.append((doc_id, start if wanted is None else None, n, zlib.crc32(ids), ids if keep_ids else None))
                        start, held = start + n, held + (len(ids) if keep_ids else 64)
                        if held > 4_000_000:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    # The manifest is small, but each of its rows stands for a file: one task for each.
    files = manifest.select("file", "start").repartition(max(1, manifest.count()))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read every document's place, length and checksum back."""
    folder = scratch_path(spark, "token-files")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, file)
    return read_token_files(manifest, folder, keep_ids=False)
