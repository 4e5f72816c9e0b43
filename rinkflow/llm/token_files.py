"""Binary files of token ids in which each text can be read by itself.

A folder holds shards, in ascending order of the texts' ids.  Every text is
one zstandard frame of its token ids (little-endian, 16 bits where the
vocabulary allows it, else 32).  Most texts are too short to compress well
alone, so all frames share a dictionary trained on serialised ids:

- ``dictionary``: the shared zstandard dictionary
- ``*.tokens``: the frames of a shard, end to end
- ``*.index``: an Arrow file with each text's id, tokens and end in the shard
- ``manifest.json``: the shards in order with their numbers of tokens, and
  the dictionary's SHA-256, which readers check

Spark writes and reads the folders as a data source of its own.  Tasks write
files under fresh names, and only the manifest, written at the end, makes them
count: a task that is repeated after a lost executor leaves no trace in it.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from tokenizers import Tokenizer

from rinkflow.llm.columns import strings
from rinkflow.llm.packing import ByteLevelEncoder
from rinkflow.llm.staging import staged
from rinkflow.llm.words import text_slices

#: Bytes of tokens that a reading task hands on at once.
BATCH_BYTES = 8 << 20


class TokenFolder:
    """Files of one folder, local or on any file system that Arrow can open."""

    def __init__(self, path: str):
        uri = re.sub(r"^file:/*", "/", path)
        self.files, self.root = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)

    def read(self, name: str) -> bytes:
        with self.files.open_input_file(f"{self.root}/{name}") as file:
            return file.read()

    def write(self, name: str, content: bytes) -> None:
        with self.files.open_output_stream(f"{self.root}/{name}") as file:
            file.write(content)

    @cached_property
    def manifest(self) -> dict:
        return json.loads(self.read("manifest.json"))

    @cached_property
    def dictionary(self) -> zstandard.ZstdCompressionDict | None:
        """The shared dictionary; none for a folder without texts to learn from."""
        content = self.read("dictionary")
        return zstandard.ZstdCompressionDict(content) if content else None

    def checked_reader(self) -> zstandard.ZstdDecompressor:
        if hashlib.sha256(self.read("dictionary")).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(f"{self.root}: the dictionary is not the one that the texts were compressed with")
        return zstandard.ZstdDecompressor(dict_data=self.dictionary) if self.dictionary else zstandard.ZstdDecompressor()

    def index(self, shard: str) -> pa.Table:
        with self.files.open_input_file(f"{self.root}/{shard}.index") as file:
            return pa.ipc.open_file(file).read_all()


@dataclass
class Shard(WriterCommitMessage, InputPartition):
    """One shard: its place, its files' name, its texts and tokens, and the tokens before it."""
    number: int
    name: str
    texts: int
    tokens: int
    start: int = 0


class TokenWriter(DataSourceArrowWriter):
    """Writes rows of (id, serialised ids) in the order in which they come."""

    def __init__(self, path: str, width: int, id_type: str, level: int):
        self.path, self.width, self.id_type, self.level = path, width, id_type, level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Shard:
        folder = TokenFolder(self.path)
        number = TaskContext.get().partitionId()
        shard = Shard(number, f"{number:06d}-{uuid.uuid4().hex[:12]}", 0, 0)
        options = {"dict_data": folder.dictionary} if folder.dictionary else {}
        compressor = zstandard.ZstdCompressor(level=self.level, write_content_size=True, **options)
        ids, sizes, ends, at = [], [], [], 0
        with folder.files.open_output_stream(f"{folder.root}/{shard.name}.tokens") as out:
            for batch in iterator:
                ids.append(batch.column(0))
                for tokens in batch.column(1):
                    content = tokens.as_buffer()
                    at += out.write(compressor.compress(content))
                    ends.append(at)
                    sizes.append(content.size // self.width)
        if ends:
            table = pa.table({"id": pa.chunked_array(ids), "tokens": pa.array(sizes, pa.int64()), "end": pa.array(ends, pa.int64())})
            with folder.files.open_output_stream(f"{folder.root}/{shard.name}.index") as file, pa.ipc.new_file(file, table.schema) as index:
                index.write_table(table)
        shard.texts, shard.tokens = len(ends), sum(sizes)
        return shard

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        folder = TokenFolder(self.path)
        shards = sorted((m for m in messages if isinstance(m, Shard) and m.texts), key=lambda s: s.number)
        folder.write("manifest.json", json.dumps({
            "id_type": self.id_type, "bytes_per_token": self.width, "dictionary_sha256": hashlib.sha256(folder.read("dictionary")).hexdigest(),
            "shards": [{"name": s.name, "texts": s.texts, "tokens": s.tokens} for s in shards]}).encode())


class TokenReader(DataSourceReader):
    """Reads one shard per task: id, tokens of all texts before, and ids as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Shard]:
        shards, start = [], 0
        for number, entry in enumerate(TokenFolder(self.path).manifest["shards"]):
            shards.append(Shard(number, start=start, **entry))
            start += entry["tokens"]
        return shards or [Shard(0, "", 0, 0)]

    def read(self, partition: Shard) -> Iterator[pa.RecordBatch]:
        if not partition.texts:
            return
        folder = TokenFolder(self.path)
        decompressor, kind = folder.checked_reader(), f"<u{folder.manifest['bytes_per_token']}"
        index = folder.index(partition.name)
        tokens, ends = (index.column(c).to_numpy() for c in ("tokens", "end"))
        starts = partition.start + np.cumsum(tokens) - tokens
        with folder.files.open_input_stream(f"{folder.root}/{partition.name}.tokens") as file:
            row, at = 0, 0
            while row < len(ends):
                # As many texts as fit into a batch, at least one.
                stop = max(row + 1, int(np.searchsorted(starts, starts[row] + BATCH_BYTES // 4)))
                ids = []
                for end in ends[row:stop].tolist():
                    ids.append(np.frombuffer(decompressor.decompress(file.read(end - at)), kind).astype("<u4").tobytes())
                    at = end
                yield pa.RecordBatch.from_arrays([index.column("id").slice(row, stop - row).combine_chunks(), pa.array(starts[row:stop]),
                                                  pa.array(ids, pa.binary())], ["id", "start", "ids"])
                row = stop


class TokenFiles(DataSource):
    """The data source ``token_files``: ``spark.read.format("token_files").load(path)`` after registering this class."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return f"id {TokenFolder(self.options['path']).manifest['id_type']}, start long, ids binary"

    def reader(self, schema: T.StructType) -> TokenReader:
        return TokenReader(self.options["path"])

    def writer(self, schema: T.StructType, overwrite: bool) -> TokenWriter:
        if overwrite:
            raise ValueError("token files are written to a new folder")
        return TokenWriter(self.options["path"], int(self.options["bytes_per_token"]), schema[0].dataType.simpleString(),
                           int(self.options["level"]))


def _serialise(path: str, end_token: int, width: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(path)
        end = np.array([end_token], np.uint32)
        for batch in batches:
            for row, rows, data, offsets in text_slices(batch, "text"):
                ids = [np.concatenate((encoder.ids(text), end)) for text in strings(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, rows), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.astype(f"<u{width}").tobytes() for i in ids], pa.binary()), batch.column(2).slice(row, rows)],
                    ["id", "n_tokens", "ids", "row"])
    return encode


def train_dictionary(tokens: DataFrame, width: int, samples: int = 2000, sample_tokens: int = 2048, size: int = 112_640) -> bytes:
    """A zstandard dictionary for serialised ids.

    Learns from stretches of up to ``sample_tokens`` ids of about ``samples``
    texts, both drawn by hash from the whole table.  The dictionary changes
    only how small the files are, never what they hold.
    """
    texts = tokens.count()
    drawn = tokens.where(F.pmod(F.xxhash64("row"), F.lit(max(texts, 1))) < samples).limit(2 * samples)
    first = F.pmod(F.xxhash64("row", F.lit(1)), F.greatest(F.col("n_tokens") - sample_tokens, F.lit(0)) + 1)
    rows = drawn.select(F.substring("ids", (first * width + 1).cast("int"), F.lit(sample_tokens * width)).alias("ids")).collect()
    content = [bytes(r.ids) for r in rows]
    try:
        return zstandard.train_dictionary(size, content, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        # Too little to learn from: the samples themselves are the dictionary.
        return b"".join(content)[-size:]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                      end_token: int = 2, shard_tokens: int = 1 << 25, level: int = 3) -> None:
    """Write the token ids of all texts to a new folder ``path`` that all executors share.

    ``tokenizer`` is the path of a byte-level tokenizer JSON file that every
    executor can open.  ``end_token`` follows each text's ids; null and empty
    texts are that token alone.  Texts lie in ascending order of their id
    (null first, repeated ids in the order of the table) in shards of about
    ``shard_tokens`` tokens.  Other columns do not matter; an empty table
    gives a folder without shards.
    """
    spark = docs.sparkSession
    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_token) < 1 << 16 else 4
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    tokens = staged(rows.mapInArrow(_serialise(tokenizer, end_token, width), f"id {kind}, n_tokens long, ids binary, row long"), "token-ids")
    folder = TokenFolder(path)
    folder.files.create_dir(folder.root, recursive=True)
    folder.write("dictionary", train_dictionary(tokens, width))
    shards = (tokens.agg(F.sum("n_tokens")).first()[0] or 0) // shard_tokens + 1
    spark.dataSource.register(TokenFiles)
    tokens.repartitionByRange(shards, "id", "row").sortWithinPartitions("id", "row").select("id", "ids") \
        .write.format(TokenFiles.name()).mode("append").option("bytes_per_token", width).option("level", level).save(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All texts of a folder: ``id``, ``start`` (tokens of all texts before it) and ``ids``, little-endian 32-bit numbers."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format(TokenFiles.name()).load(path)


def read_text_tokens(path: str, text_id: object) -> list[np.ndarray]:
    """Token ids of the texts with one id, without reading other texts: each shard's index says where they lie."""
    folder = TokenFolder(path)
    decompressor, kind = folder.checked_reader(), f"<u{folder.manifest['bytes_per_token']}"
    found = []
    for shard in folder.manifest["shards"]:
        index = folder.index(shard["name"])
        ids, ends = index.column("id"), index.column("end").to_numpy()
        rows = np.flatnonzero((pc.is_null(ids) if text_id is None else pc.fill_null(pc.equal(ids, text_id), False)).to_numpy())
        if len(rows):
            with folder.files.open_input_file(f"{folder.root}/{shard['name']}.tokens") as file:
                for row in rows.tolist():
                    begin = int(ends[row - 1]) if row else 0
                    found.append(np.frombuffer(decompressor.decompress(file.read_at(int(ends[row]) - begin, begin)), kind))
    return found
