"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern; each piece is merged on its own. A segment tree
over the piece's byte positions holds, at its root, the leftmost pair of
lowest rank; a merge rewrites three leaves (the merged pair and its two live
neighbours), each along one path to the root. Short pieces are merged many at
a time, one tree per row of an array; a long piece has a tree of its own, so
even a text without any white space costs n log n.

Rank files hold one ``<base64 token> <rank>`` per line; ranks are token ids.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.frames import add_columns, prepare, read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NO_TOKEN = 0xFFFF  # marks merged positions and the ends of a piece
_NO_PAIR = np.int64(2**62)
_SHORT = 62  # bytes of the longest piece merged in a row of the shared array
_SLICE_CHARS = 1_000_000  # text split into pieces at a time
_CACHED_PIECES = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes texts by one rank table (up to 65,535 tokens, all single bytes among them)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if len(ranks) > _NO_TOKEN or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("ranks must hold every single byte and fewer than 65,536 tokens")
        self._ranks = ranks
        self._split = regex.compile(pattern)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:cut]] << 16 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pair_ranks = pairs
        keys = np.fromiter(pairs.keys(), np.uint32, len(pairs))
        order = np.argsort(keys)
        self._pair_keys = np.append(keys[order], np.uint32(2**32 - 1))
        self._pair_values = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], -1)
        self._cache: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one text; none for null."""
        return np.frombuffer(self.encode_packed([text])[0], "<u4")

    def encode_packed(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        out, waiting, size = [], [], 0
        for text in texts:
            text = text or ""
            if len(text) > _SLICE_CHARS:
                matches = (m.group() for m in self._split.finditer(text))
                out += self._join(waiting)
                out.append(b"".join(b"".join(self._join([part])) for part in iter(lambda: list(itertools.islice(matches, 200_000)), [])))
                waiting, size = [], 0
                continue
            waiting.append(self._split.findall(text))
            size += len(text)
            if size > _SLICE_CHARS:
                out += self._join(waiting)
                waiting, size = [], 0
        return out + self._join(waiting)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def _join(self, texts: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as pieces; pieces seen before come from the cache."""
        unseen = set().union(*texts).difference(self._cache)
        if len(self._cache) + len(unseen) > _CACHED_PIECES:
            self._cache.clear()
            unseen = set().union(*texts)
        self._learn(unseen)
        return [b"".join(map(self._cache.__getitem__, pieces)) for pieces in texts]

    def _learn(self, pieces: set[str]) -> None:
        rows: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            whole = self._ranks.get(data)
            if whole is not None:
                self._cache[piece] = whole.to_bytes(4, "little")
            elif len(data) > _SHORT:
                self._cache[piece] = self._merge_long(data)
            else:
                rows.setdefault((len(data) + 1).bit_length(), []).append((piece, data))
        for levels, group in rows.items():
            packed = self._merge_short([data for _, data in group], levels)
            self._cache.update(zip((piece for piece, _ in group), packed))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens, -1 where they do not merge."""
        keys = (left << 16 | right).astype(np.uint32)
        at = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[at] == keys, self._pair_values[at], -1)

    def _merge_short(self, pieces: list[bytes], levels: int) -> list[bytes]:
        """Merge many pieces at once: row r of each flat array is one piece between two end marks."""
        width, n = 1 << levels, len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        ids = np.full((n, width), _NO_TOKEN, np.int64)
        inside = np.arange(width) < lengths[:, None] + 1
        inside[:, 0] = False
        ids[inside] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # Neighbours and leaves: position p of row r is r * width + p.
        flat = np.arange(n * width)
        after, before = np.minimum(flat + 1, n * width - 1), np.maximum(flat - 1, 0)
        ids = ids.ravel()
        tree = np.full((n, 2 * width), _NO_PAIR, np.int64)
        ranks = self._pairs(ids, ids[after]).reshape(n, width)
        tree[:, width:] = np.where(ranks >= 0, ranks * width + np.arange(width), _NO_PAIR)
        for level in range(levels - 1, -1, -1):
            low, high = 1 << level, 2 << level
            tree[:, low:high] = np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2])
        tree = tree.ravel()
        live = np.arange(n)
        while True:
            least = tree[live * 2 * width + 1]
            live, least = live[least < _NO_PAIR], least[least < _NO_PAIR]
            if not len(live):
                break
            at = live * width + least % width
            gone = after[at]
            ids[at], ids[gone] = least // width, _NO_TOKEN
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            leaves = np.concatenate([at, left, gone])
            ranks = np.concatenate([self._pairs(ids[at], ids[after[at]]), self._pairs(ids[left], ids[at]), np.full(len(at), -1)])
            position, base = leaves % width, leaves // width * 2 * width
            tree[base + width + position] = np.where(ranks >= 0, ranks * width + position, _NO_PAIR)
            node = width + position
            for _ in range(levels):
                node >>= 1
                child = base + 2 * node
                tree[base + node] = np.minimum(tree[child], tree[child + 1])
        kept = ids != _NO_TOKEN
        ends = np.cumsum(kept.reshape(n, width).sum(1)) * 4
        packed = ids[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, data: bytes) -> bytes:
        """Merge one long piece over a tree of its own."""
        n = len(data)
        width = 1 << n.bit_length()
        rank_of, none = self._pair_ranks.get, int(_NO_PAIR)
        ids = [*self._byte_ids[np.frombuffer(data, np.uint8)].tolist(), _NO_TOKEN]
        after, before = list(range(1, n + 2)), list(range(-1, n))

        def leaf(at: int) -> int:
            rank = rank_of(ids[at] << 16 | ids[after[at]]) if after[at] <= n else None
            return none if rank is None else rank * width + at

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = width + at
            tree[node] = value
            while node > 1:
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            ids[at], ids[gone] = rank, _NO_TOKEN
            after[at] = after[gone]
            before[after[at]] = at
            put(gone, none)
            put(at, leaf(at))
            if before[at] >= 0:
                put(before[at], leaf(before[at]))
        return np.array([i for i in ids if i != _NO_TOKEN], "<u4").tobytes()


def _broadcast_codec(df: DataFrame, rank_path: str, pattern: str):
    """The codec for every Python worker, which keeps it, with its cache of pieces, between tasks."""
    prepare(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(rank_path), pattern))


def encode_texts(df: DataFrame, rank_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add `token_ids` (array<int>), `n_tokens` and `ids_sha256` to every row.

    Whole texts are encoded, without special tokens; a null text counts as
    empty and has no ids. `ids_sha256` is the hash of the ids as little-endian
    unsigned 32-bit integers. Other columns stay; columns named like the
    added ones are replaced. The rank file (about 1 MB) is read where the job
    is started and broadcast.
    """
    codec = _broadcast_codec(df, rank_path, pattern)

    def compute(batch: pa.RecordBatch) -> dict:
        packed = codec.value.encode_packed(batch.column(text).to_pylist())
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(packed), "<u4").astype(np.int32))
        return {
            "token_ids": pa.ListArray.from_arrays(offsets, ids),
            "n_tokens": counts,
            "ids_sha256": [hashlib.sha256(p).hexdigest() for p in packed],
        }

    return add_columns(df, "token_ids array<int>, n_tokens bigint, ids_sha256 string", compute)


def decode_ids(df: DataFrame, rank_path: str, ids: str = "token_ids") -> DataFrame:
    """Add `decoded` (binary), the bytes that each row's ids stand for; null ids decode to no bytes."""
    codec = _broadcast_codec(df, rank_path, SPLIT_PATTERN)

    def compute(batch: pa.RecordBatch) -> dict:
        rows = (row.values for row in batch.column(ids))
        return {"decoded": [b"" if row is None else codec.value.decode(row.to_numpy().astype("<u4").tobytes()) for row in rows]}

    return add_columns(df, "decoded binary", compute)


def encode_checked(documents: DataFrame, rank_path: str) -> DataFrame:
    """Each document's `doc_id`, `n_tokens`, `token_ids` and `round_trip`: whether the ids decode to the text's bytes."""
    tokens = decode_ids(encode_texts(documents.select("doc_id", "text"), rank_path), rank_path)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "n_tokens", "token_ids", same.alias("round_trip"))


def default_rank_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes these decode to."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, default_rank_path()).drop("text")
    return decode_ids(encoded, default_rank_path()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
