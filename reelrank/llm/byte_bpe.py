"""Byte-level BPE encoding and decoding with a published rank file.

Texts are split by the tokenizer's pattern into pieces.  Within a block of
documents every distinct piece is encoded once, all pieces together: an inverted
index leads from the pairs that make a token to the positions where they stand,
merges are applied in rank order wherever they occur, and each merge updates only
the pairs it touches.  Pieces do not influence each other, so blocks can be
encoded anywhere and nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import Recent, no_cycle_search, read_documents

# The split pattern that belongs to the rank file.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
GAP = (1 << 31) - 1  # stands before, between and after pieces; nothing merges with it
COMMON = 40  # places a merge must have on average to be applied to whole arrays
BLOCK_BYTES = 3 << 20
MEMO_PIECES = 250_000


class MergeReplay:
    """Encodes many pieces at once by replaying the merges of a rank table over all of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # (left id, right id) -> id of the token that the two make
        self.pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank
                      for token, rank in ranks.items() for i in range(1, len(token))
                      if token[:i] in ranks and token[i:] in ranks}
        self.octets = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.first = np.array([[self.pairs.get(a << 32 | b, -1) for b in self.octets.tolist()]
                               for a in self.octets.tolist()], np.int32)
        keys = np.array(list(self.pairs), np.int64)
        made = np.array(list(self.pairs.values()), np.int32)
        left, right = (keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32)
        self.after = self._partners(left, right, made)
        self.before = self._partners(right, left, made)

    @staticmethod
    def _partners(of: np.ndarray, other: np.ndarray, made: np.ndarray) -> dict[int, tuple]:
        """For each token the tokens that merge with it, in order, and what they make."""
        order = np.lexsort((other, of))
        tokens, starts = np.unique(of[order], return_index=True)
        return dict(zip(tokens.tolist(), zip(np.split(other[order], starts[1:]),
                                             np.split(made[order], starts[1:]))))

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers."""
        known = [self.ranks.get(p) for p in pieces]
        rest = [p for p, rank in zip(pieces, known) if rank is None]
        replayed = iter(self._replay(rest) if rest else ())
        return [next(replayed) if rank is None else rank.to_bytes(4, "little") for rank in known]

    def _replay(self, pieces: list[bytes]) -> list[bytes]:
        ends = np.cumsum([len(p) + 1 for p in pieces])
        octets = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        ids = self.octets[octets]
        ids[0] = ids[ends] = GAP
        makes = np.append(self.first[octets[:-1], octets[1:]], np.int32(-1))
        makes[(ids == GAP) | (np.append(ids[1:], GAP) == GAP)] = -1
        ids = self._merge_rare(*self._merge_common(ids, makes))
        ends = np.flatnonzero(ids == GAP)[1:] - np.arange(1, len(pieces) + 1)
        packed = ids[ids != GAP].astype("<u4").tobytes()
        ends = ends.tolist()
        return [packed[4 * a:4 * b] for a, b in zip([0, *ends], ends)]

    def _merge_common(self, ids: np.ndarray, makes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to whole arrays of positions while they occur in many places.

        A piece in which occurrences touch, or in which an earlier merge becomes possible, is
        left as it is for ``_merge_rare``, which goes position by position.
        """
        where = {k: [p] for k, p in _by_value(makes, np.flatnonzero(makes >= 0).astype(np.int32))}
        piece = np.cumsum(ids == GAP, dtype=np.int32)
        frozen = np.zeros(piece[-1] + 1, bool)
        after = np.arange(1, len(ids) + 1, dtype=np.int32)
        before = np.arange(-1, len(ids) - 1, dtype=np.int32)
        due = list(where)
        usual = 10.0 * COMMON
        while due and usual > COMMON:
            made = heapq.heappop(due)
            spots = np.unique(np.concatenate(where.pop(made)))
            usual += (len(spots) - usual) / 64
            spots = spots[(makes[spots] == made) & ~frozen[piece[spots]]]
            gone = after[spots]
            end, left = after[gone], before[spots]
            right_makes = _lookup(self.after.get(made), ids[end])
            left_makes = _lookup(self.before.get(made), ids[left])
            odd = (((right_makes >= 0) & (right_makes < made))
                   | ((left_makes >= 0) & (left_makes < made)))
            odd[:-1] |= end[:-1] >= spots[1:]
            if odd.any():
                frozen[piece[spots[odd]]] = True
                fine = ~frozen[piece[spots]]
                spots, gone, end, left, right_makes, left_makes = (
                    x[fine] for x in (spots, gone, end, left, right_makes, left_makes))
            ids[spots], ids[gone], makes[gone] = made, -1, -1
            after[spots], before[end] = end, spots
            makes[spots], makes[left] = right_makes, left_makes
            new = np.concatenate([spots[right_makes >= 0], left[left_makes >= 0]])
            for kind, part in _by_value(makes, new):
                if kind in where:
                    where[kind].append(part)
                else:
                    where[kind] = [part]
                    heapq.heappush(due, kind)
        alive = ids >= 0
        return ids[alive], makes[alive]

    def _merge_rare(self, ids: np.ndarray, makes: np.ndarray) -> np.ndarray:
        """Apply the remaining merges position by position."""
        where = {k: p.tolist() for k, p in _by_value(makes, np.flatnonzero(makes >= 0))}
        token, makes = ids.tolist(), makes.tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        pair, push = self.pairs.get, heapq.heappush
        due = list(where)  # sorted, so already a heap
        while due:
            made = heapq.heappop(due)
            spots = where.pop(made)
            spots.sort()
            for done, at in enumerate(spots, 1):
                if makes[at] != made:
                    continue  # another merge took a part of this pair
                gone = after[at]
                end, left = after[gone], before[at]
                token[at], token[gone], makes[gone] = made, -1, -1
                after[at], before[end] = end, at
                makes[at] = right = pair(made << 32 | token[end], -1)
                makes[left] = new = pair(token[left] << 32 | made, -1)
                if right >= 0:
                    if right in where:
                        where[right].append(at)
                    else:
                        where[right] = [at]
                        push(due, right)
                if new >= 0:
                    if new in where:
                        where[new].append(left)
                    else:
                        where[new] = [left]
                        push(due, new)
                if (-1 < right < made or -1 < new < made) and done < len(spots):
                    where[made] = spots[done:]  # an earlier merge has become possible: it goes first
                    push(due, made)
                    break
        ids = np.array(token)
        return ids[ids >= 0]


def _by_value(values: np.ndarray, spots: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The spots grouped by the value that stands there, in order of value."""
    if not len(spots):
        return []
    found = values[spots]
    order = np.argsort(found, kind="stable")
    found, spots = found[order], spots[order]
    starts = np.flatnonzero(found[1:] != found[:-1]) + 1
    return list(zip(found[np.append(0, starts)].tolist(), np.split(spots, starts)))


def _lookup(partners: tuple[np.ndarray, np.ndarray] | None, tokens: np.ndarray) -> np.ndarray:
    """What each token makes with the one whose partners are given, or -1."""
    if partners is None:
        return np.full(len(tokens), -1, np.int32)
    others, made = partners
    at = np.minimum(np.searchsorted(others, tokens), len(others) - 1)
    return np.where(others[at] == tokens, made[at], np.int32(-1))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def replay(path: str) -> MergeReplay:
    return MergeReplay(read_ranks(path))


def decode_ids(ids: bytes | None, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def piece_memo(model: MergeReplay) -> Recent:
    return Recent(MEMO_PIECES, lambda pieces: model.encode([p.encode() for p in pieces]))


def encode_texts(texts: list[str], memo: Recent, pattern: str = PATTERN) -> list[bytes]:
    """Ids of each text; ``memo`` encodes the pieces it has not seen lately, all together."""
    cut = list(map(regex.compile(pattern).findall, texts))
    ids = memo.look_up(set().union(*cut))
    return [b"".join(map(ids, pieces)) for pieces in cut]


def blocks(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``BLOCK_BYTES`` of text each."""
    sizes = np.cumsum([len(v.as_buffer()) if v.is_valid else 0
                       for v in batch.column(column).cast(pa.binary())])
    start = 0
    while start < len(sizes):
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + BLOCK_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id",
           text_col: str = "text", with_octets: bool = False) -> DataFrame:
    """``(id, ids)``: each text's token ids, packed as little-endian 32-bit integers.

    With ``with_octets`` the ids are also decoded again, to a further column ``octets``.

    A null or empty text has no ids.  Strings of special tokens are ordinary
    text.  The rank file must be readable at ``rank_path`` on every node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replay(rank_path)
        memo = piece_memo(model)
        with no_cycle_search():
            for part in (p for batch in batches for p in blocks(batch)):
                ids = encode_texts([t or "" for t in part.column(1).to_pylist()], memo)
                found = {"id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if with_octets:
                    found["octets"] = pa.array([decode_ids(i, model.tokens) for i in ids], pa.binary())
                yield pa.record_batch(found)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, ids binary" + ", octets binary" * with_octets))


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` with a column ``octets``: the bytes that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(rank_path).items()}
        for batch in batches:
            for part in blocks(batch):
                octets = [decode_ids(ids, tokens) for ids in part.column(1).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(octets, pa.binary())],
                                      names=["id", "ids", "octets"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids binary, octets binary")


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of both, to verify a tokenizer."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    rows = encode(read_documents(spark, data_dir), ranks, with_octets=True)
    return rows.select(F.col("id").alias("doc_id"),
                       F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("octets", 256).alias("decoded_sha256"))
