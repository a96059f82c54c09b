"""Read and write tokenized corpora as range-coded shards in ascending ``doc_id`` order.

A corpus is a folder of shards plus a manifest, which is written last and lists the shards in order with their sizes.
Each shard is a sequence of independently decodable blocks containing whole documents:

    header:  magic, document count, payload size in bytes, CRC-32 of index and payload, CRC-32 of the token ids
    index:   id, null flag and token count of each document
    payload: the documents' token ids, encoded by ``range_coder``
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from placewise.llm import range_coder
from placewise.llm.arrays import lengths_to_offsets
from placewise.llm.runtime import iter_chunks, map_batches, texts_by_id
from placewise.llm.storage import create_file, create_output_folder, open_file
from placewise.llm.tokens import (
    ID_TYPE,
    TOKENIZER_CHUNK_BYTES,
    ids_to_bytes,
    tokenize_texts,
)
from placewise.sources.files import resolve_location

MANIFEST = "manifest.json"

_MAGIC = b"TOK1"
_BLOCK_HEADER = struct.Struct("<4sIQII")
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


class CorruptShard(ValueError):
    """Raised when a shard fails a checksum or does not match the manifest."""


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    block_text_bytes: int = TOKENIZER_CHUNK_BYTES,
) -> None:
    """Tokenize ``text``, append ``end_id`` to each document and write the ids to a new folder, ordered by ``doc_id``.

    ``vocabulary`` is the path of a ``tokenizers`` file and must be readable by every executor. Each block covers
    about ``block_text_bytes`` of text, or one longer document; documents are never split.

    Rows are not deduplicated. Null or empty text produces only ``end_id``. Null document ids sort first, and ties
    are broken by a hash of the text. Other columns are ignored. Empty input produces no shards.
    """
    target = create_output_folder(documents.sparkSession, folder)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        texts_by_id(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(
        _write_shard,
        folder=target.uri,
        vocabulary=vocabulary,
        end_id=end_id,
        size=block_text_bytes,
    )
    shards = map_batches(
        sorted_docs, write, "name string, n_documents long, n_tokens long"
    ).collect()
    (target / MANIFEST).write_json(
        {"end_id": end_id, "shards": [shard.asDict() for shard in sorted(shards)]}
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Reading a corrupt shard fails with ``CorruptShard``.
    """
    source = resolve_location(spark, folder)
    shards = (source / MANIFEST).read_json()["shards"]
    starts = accumulate((shard["n_tokens"] for shard in shards), initial=0)
    shard_ranges = [
        {
            "uri": f"{source.uri}/{shard['name']}",
            "start": start,
            "stop": start + shard["n_tokens"],
        }
        for shard, start in zip(shards, starts)
    ]
    schema = pa.schema({"uri": pa.string(), "start": pa.int64(), "stop": pa.int64()})
    tasks = spark.createDataFrame(
        pa.Table.from_pylist(shard_ranges, schema)
    ).repartitionByRange(len(shards) or 1, "start")
    return map_batches(
        tasks, _read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    vocabulary: str,
    end_id: int,
    size: int,
):
    chunks = iter_chunks(batches, size)
    if (first_chunk := next(chunks, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}.tok"
    n_documents = 0
    n_tokens = 0
    with create_file(folder, name) as stream:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = tokenize_texts(chunk["text"], vocabulary, end_id)
            stream.write(_encode_block(chunk["doc_id"], ids, offsets))
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
    yield {"name": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}


def _encode_block(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    index = np.empty(len(doc_ids), _INDEX_ENTRY)
    index["doc_id"], index["is_null"], index["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        np.diff(offsets),
    )
    payload = range_coder.encode(ids)
    body = index.tobytes() + payload
    return (
        _BLOCK_HEADER.pack(
            _MAGIC, len(index), len(payload), zlib.crc32(body), zlib.crc32(ids)
        )
        + body
    )


def _read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = shard["start"]
        for index, ids in _decode_blocks(shard["uri"]):
            offsets = lengths_to_offsets(index["n_tokens"])
            yield {
                "doc_id": pa.array(
                    index["doc_id"].copy(), mask=index["is_null"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_to_bytes(ids, offsets),
            }
            start += len(ids)
        if start != shard["stop"]:
            raise CorruptShard(
                f"{shard['uri']} does not hold the number of ids that the manifest states"
            )


def _decode_blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    with open_file(uri) as stream:
        while (position := stream.tell()) < stream.size():
            corruption_error = CorruptShard(
                f"the block at byte {position} of {uri} is damaged"
            )
            header = stream.read(_BLOCK_HEADER.size)
            if len(header) < _BLOCK_HEADER.size:
                raise corruption_error
            magic, n_documents, payload_bytes, body_crc, ids_crc = _BLOCK_HEADER.unpack(
                header
            )
            index_bytes = n_documents * _INDEX_ENTRY.itemsize
            body = stream.read(
                min(index_bytes + payload_bytes, stream.size() - stream.tell())
            )
            if (
                magic != _MAGIC
                or len(body) != index_bytes + payload_bytes
                or zlib.crc32(body) != body_crc
            ):
                raise corruption_error
            ids = range_coder.decode(body[index_bytes:]).astype(ID_TYPE, copy=False)
            if zlib.crc32(ids) != ids_crc:
                raise corruption_error
            yield np.frombuffer(body, _INDEX_ENTRY, n_documents), ids
