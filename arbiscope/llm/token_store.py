"""Token ids of whole documents in a compressed, chunked binary table.

A chunk holds the ids of consecutive whole documents. Its ids are cut into
fixed-size blocks; each block is transposed into planes (all lowest bytes
first, or all lowest bits), and each plane is compressed with zstandard. High
planes of small ids are almost constant, so they take next to no space. A chunk
row also says which documents it holds, how long they are and how long each
compressed plane is, so a reader can find any document from the narrow columns
and decode a chunk by itself.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
# Distinct pieces of text whose ids a worker remembers, and characters cut and tokenized at once.
REMEMBERED = 400_000
BATCH_CHARS = 1 << 22
LEARNED_CHARS = 1 << 18
# A space and ASCII letters, which byte-level pre-tokenization keeps together and apart from a closing mark.
PLAIN_WORD = re.compile(r" [A-Za-z]+([.,;:!?]?)")
END_ID = 0
CHUNKS = ("part int, chunk int, doc_ids array<bigint>, n_tokens array<bigint>, n_ids bigint, "
          "plane_bytes array<int>, payload binary")


class Encoder:
    """Ids of texts as little-endian 32-bit bytes, remembering repeated pieces.

    With byte-level pre-tokenization no token crosses a space that follows a
    visible character, so a text may be cut there and the pieces encoded apart.
    Other tokenizers get every text whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._cuts = (type(self._tokenizer.pre_tokenizer).__name__ == "ByteLevel"
                      and self._tokenizer.normalizer is None and not self._tokenizer.pre_tokenizer.add_prefix_space)
        self._model = self._tokenizer.model
        # The model can be asked for plain words itself, unless an added token may lie inside them.
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._asks_model = self._cuts and self._tokenizer.pre_tokenizer.use_regex and all(t.special for t in added)
        self._marks = {mark: self._ids(mark).tobytes() for mark in ".,;:!?"}
        self._known: dict[str, bytes] = {}
        # In a byte-level vocabulary every character of a token stands for one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        self._bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _word_ids(self, word: str) -> bytes:
        tokens = self._model.tokenize("\u0120" + word)  # how a space is written in byte-level vocabularies
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: plain words by the model alone, which costs less than half, and
        others many at a time as one text where they may be cut apart again."""
        joined = []
        for piece in pieces:
            plain = PLAIN_WORD.fullmatch(piece) if self._asks_model else None
            if plain and plain[1]:
                word = self._known.get(piece[:-1]) or self._word_ids(piece[1:-1])
                self._known[piece] = word + self._marks[plain[1]]
            elif plain:
                self._known[piece] = self._word_ids(piece[1:])
            elif piece[:1] == " " and not piece[-1].isspace():
                joined.append(piece)
            else:
                self._known[piece] = self._ids(piece).tobytes()
        sizes = np.cumsum([len(p) for p in joined])
        for batch in np.split(np.arange(len(joined)), np.flatnonzero(np.diff(sizes // LEARNED_CHARS)) + 1):
            part = [joined[k] for k in batch]
            ids = self._ids("".join(part))
            ends = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum([len(p.encode()) for p in part])) + 1
            data, start = ids.tobytes(), 0
            for piece, end in zip(part, (4 * ends).tolist()):
                self._known[piece] = data[start:end]
                start = end

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text, in order; none for null and empty texts.

        Texts are cut and looked up many at a time, which costs less than text by text.
        """
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= BATCH_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if not self._cuts:
            yield from (self._ids(text).tobytes() for text in texts)
        elif texts:
            pieces, numbers, ends = _cut(texts)
            new = [p for p in pieces if p not in self._known]
            if len(self._known) + len(new) > REMEMBERED:
                self._known.clear()
                new = pieces
            self._learn(new)
            ids = pa.array([self._known[p] for p in pieces], pa.large_binary()).take(pa.array(numbers))
            data, places = ids.buffers()[2], np.frombuffer(ids.buffers()[1], np.int64)
            bounds = [0, *places[ends].tolist()]
            yield from (data[i:j].to_pybytes() for i, j in zip(bounds[:-1], bounds[1:]))


def _cut(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different pieces of the texts, the number of each piece in turn, and where each text's pieces end.

    A piece is listed twice if it also begins a text. Texts are cut before each space that does not follow white space.
    """
    words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    first = words.offsets.to_numpy()
    coded = words.values.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    begins_text = np.zeros(len(codes), dtype=bool)
    begins_text[first[:-1]] = True
    no_cut = np.array([not word or word[-1].isspace() for word in distinct])
    starts = np.flatnonzero(begins_text | ~np.concatenate(([False], no_cut[codes[:-1]])))
    sizes = np.diff(starts, append=len(codes))
    numbers, begins_text = codes[starts], begins_text[starts]
    pieces = [" " + word for word in distinct]
    # Pieces that begin a text or hold several words are put together one by one.
    own = {}
    for k in np.flatnonzero(begins_text | (sizes > 1)).tolist():
        piece = " ".join([distinct[c] for c in codes[starts[k]:starts[k] + sizes[k]]])
        numbers[k] = own.setdefault(piece if begins_text[k] else " " + piece, len(pieces) + len(own))
    pieces += own
    used = np.bincount(numbers, minlength=len(pieces)) > 0
    return ([pieces[k] for k in np.flatnonzero(used).tolist()], (np.cumsum(used) - 1)[numbers],
            np.searchsorted(starts, first[1:]))


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker and tokenizer, kept between tasks."""
    return Encoder(definition)


def pack(ids: np.ndarray, bits: bool = False) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks of ``ids``, and the length of each plane."""
    squeeze = zstandard.ZstdCompressor(level=3)
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        if bits:
            block = np.packbits(np.unpackbits(block, axis=1, bitorder="little"), axis=0)
        planes += [squeeze.compress(np.ascontiguousarray(p).tobytes()) for p in block.T]
    return b"".join(planes), [len(p) for p in planes]


def unpack(payload: bytes, plane_bytes: list[int], n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given; the number of planes tells bits from bytes."""
    expand = zstandard.ZstdDecompressor()
    blocks = -(-n_ids // BLOCK_IDS)
    width = len(plane_bytes) // max(blocks, 1)
    ends = np.cumsum(plane_bytes)
    out = []
    for k in range(blocks):
        size = min(BLOCK_IDS, n_ids - k * BLOCK_IDS)
        planes = [np.frombuffer(expand.decompress(payload[e - n:e]), np.uint8)
                  for e, n in zip(ends[k * width:][:width].tolist(), plane_bytes[k * width:][:width])]
        block = np.stack(planes, axis=1)
        if width == 32:
            block = np.packbits(np.unpackbits(block, axis=0, count=size), axis=1, bitorder="little")
        out.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(out) if out else np.empty(0, dtype="<u4")


def _chunk_rows(batches: Iterator[pd.DataFrame], definition: str, bits: bool) -> Iterator[pd.DataFrame]:
    part, number = TaskContext.get().partitionId(), 0
    encode = encoder(definition).encode
    end = np.array([END_ID], dtype="<u4").tobytes()
    doc_ids, parts, size = [], [], 0

    def row() -> pd.DataFrame:
        ids = np.frombuffer(b"".join(parts), dtype="<u4")
        payload, planes = pack(ids, bits)
        return pd.DataFrame({"part": [part], "chunk": [number], "doc_ids": [doc_ids],
                             "n_tokens": [[len(p) // 4 for p in parts]], "n_ids": [len(ids)],
                             "plane_bytes": [planes], "payload": [payload]})

    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].astype(object), encode(batch["text"])):
            doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
            parts.append(ids + end)
            size += len(parts[-1]) // 4
            if size >= CHUNK_IDS:
                yield row()
                doc_ids, parts, size, number = [], [], 0, number + 1
    if parts:
        yield row()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", bits: bool = False) -> None:
    """Encode every whole text and save the ids below ``path`` in order of the ids.

    Id 0 ends each document. Null and empty texts have the end id alone; rows
    with a null id come first, and repeated rows stay repeated. Ties are ordered
    by text. Only the two named columns are read. ``bits`` stores bit planes in
    place of byte planes.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInPandas(lambda batches: _chunk_rows(batches, shared.value, bits), CHUNKS).write.parquet(path))


def _starts(chunks: DataFrame) -> DataFrame:
    """(part, chunk, start): ids in all chunks before, from sums per part."""
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return (chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inner"))
            .join(offsets, "part").select("part", "chunk", (F.col("offset") + F.col("inner")).alias("start")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every saved document, decoded from its chunk.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit integers with the end id, and ``ids_crc32`` is their checksum.
    """
    chunks = spark.read.parquet(path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                data = unpack(r.payload, list(r.plane_bytes), r.n_ids).tobytes()
                ends = np.cumsum(r.n_tokens)
                ids = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), r.n_tokens)]
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(x) else int(x) for x in r.doc_ids], "Int64"),
                                    "start": r.start + ends - r.n_tokens, "n_tokens": r.n_tokens,
                                    "ids_crc32": [zlib.crc32(x) for x in ids], "ids": ids})

    return (chunks.join(_starts(chunks), ["part", "chunk"])
            .mapInPandas(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"))
