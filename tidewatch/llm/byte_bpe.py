"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Texts are not encoded one by one.  A task gathers the distinct words of its
batch of documents, lays their bytes out in one long sequence and keeps an
inverted index from each possible merge to the places where it applies.  The
merges are then replayed in rank order over all words at once; each merge
touches only its own places and their two neighbours, whose new pairs enter
the index.  Words seen before in the task keep their ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import sys
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.batches import add_columns, read_rows, utf8

RANKS = "byte_bpe_50k.tiktoken"
#: The vocabulary's split pattern: every match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
RUNS = re.compile(f"[{SPACE}]{{2}}|\0")
#: Memory that a task spends on words and their ids before it starts afresh, and that of a word's entry.
REMEMBERED_BYTES, ENTRY_BYTES = 96 << 20, 100
SLICE = 4 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank (which is also the token's id)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def cut_words(text: str) -> list[str]:
    """Cut a text into words, each with the white space before it, so that the
    pattern matches the words one by one as it would match the whole text."""
    if RUNS.search(text):
        return WORDS.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")  # no two white-space characters meet


class Merges:
    """Every pair of tokens that joins into a token, looked up for whole arrays.

    A token's rank is its id; ``NONE`` stands for "no token".
    """

    NONE = np.int64(1 << 40)

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:i]] + 1 << 20) + ranks[token[i:]] + 1: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.ranks = ranks
        self.keys = np.array([*sorted(pairs), 1 << 62], dtype=np.int64)
        self.joined = np.array([*(pairs[k] for k in self.keys[:-1].tolist()), self.NONE], dtype=np.int64)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left + 1 << 20) + right + 1
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.joined[at], self.NONE)


def replay_merges(pieces: list[bytes], merges: Merges) -> list[list[int]]:
    """Token ids of each piece, by replaying the merges over all pieces at once.

    ``places[rank]`` lists the positions whose token and right neighbour join
    into the token of that rank; ``pair`` holds the same fact by position, so
    places that a neighbouring merge has used up are recognised.  A piece takes
    one merge at a time (further places of the rank wait for the next turn), so
    it sees its merges exactly in the order it would alone.
    """
    none, sizes = merges.NONE, np.fromiter(map(len, pieces), np.int64, len(pieces))
    total = int(sizes.sum())
    owner = np.repeat(np.arange(len(pieces)), sizes)
    # One more position, holding no token, stands for "beyond the piece".
    token = np.append(merges.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], -1)
    after, before = np.arange(1, total + 2), np.arange(-1, total)
    ends = np.cumsum(sizes)[sizes > 0]
    after[ends - 1], before[ends - sizes[sizes > 0]] = total, total
    after[total] = before[total] = total
    pair, alive = merges.of(token, token[after]), np.ones(total + 1, bool)
    alive[total] = False

    possible = np.flatnonzero(pair != none)
    possible = possible[np.argsort(pair[possible], kind="stable")]
    found, first = np.unique(pair[possible], return_index=True)
    places = dict(zip(found.tolist(), (x.tolist() for x in np.split(possible, first[1:]))))
    due = list(places)
    heapq.heapify(due)
    while due:
        rank = heapq.heappop(due)
        at = np.array(places.pop(rank), np.int64)
        at = at[pair[at] == rank]
        if len(at) > 1:
            at.sort()
            piece = owner[at]
            turn = np.append(True, piece[1:] != piece[:-1])
            if not turn.all():
                places[rank] = at[~turn].tolist()
                heapq.heappush(due, rank)
                at = at[turn]
        elif not len(at):
            continue
        used = after[at]
        right, left = after[used], before[at]
        token[at], after[at], before[right] = rank, right, at
        alive[used], pair[used] = False, none
        pair[at], pair[left] = merges.of(token[at], token[right]), merges.of(token[left], token[at])
        pair[total] = none
        touched = np.concatenate([at, left])
        touched = touched[pair[touched] != none]
        for new, place in zip(pair[touched].tolist(), touched.tolist()):
            if new in places:
                places[new].append(place)
            else:
                places[new] = [place]
                heapq.heappush(due, new)
    ids, stops = token[alive].tolist(), np.cumsum(np.bincount(owner[alive[:total]], minlength=len(pieces))).tolist()
    return [ids[a:b] for a, b in zip([0, *stops], stops)]


class Encoder:
    """Encodes texts batch by batch and remembers the ids of the words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self._merges, self._split = Merges(ranks), regex.compile(PATTERN)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._known = pa.array([], pa.list_(pa.int32()))  # ids by the number of a word
        self._size = 0

    def __call__(self, texts: list[bytes]) -> pa.ListArray:
        """The token ids of each text."""
        cut = [cut_words(x.decode()) for x in texts]
        if self._size > REMEMBERED_BYTES:
            self._forget()
        number, ranks = self._number, self._merges.ranks
        new = list(set(chain.from_iterable(cut)).difference(number))
        number.update(zip(new, range(len(number), len(number) + len(new))))
        parts = [[p.encode() for p in self._split.findall(w)] for w in new]
        pieces = list(dict.fromkeys(chain.from_iterable(parts)))
        ids = {p: [ranks[p]] for p in pieces if p in ranks}  # a whole token needs no merges
        pieces = [p for p in pieces if p not in ids]
        ids.update(zip(pieces, replay_merges(pieces, self._merges)))
        found = pa.array([list(chain.from_iterable(map(ids.__getitem__, p))) for p in parts], self._known.type)
        self._known = pa.concat_arrays([self._known, found])
        self._size += found.nbytes + sum(map(sys.getsizeof, new)) + ENTRY_BYTES * len(new)

        ends = np.cumsum([0, *map(len, cut)])
        rows = self._known.take(np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int32, int(ends[-1])))
        offsets = np.asarray(rows.offsets)[ends]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows.values)


def encode(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``ids``, the token ids of the text; null and empty texts have none."""
    at = df.columns.index(text)

    def start():
        encoder = Encoder(load_ranks(ranks_path))
        return lambda batch: [encoder(utf8(batch.column(at)))]

    # Workers that other steps have used before still hold memory of theirs; smaller slices leave room for it.
    return add_columns(df, "ids array<int>", start, SLICE // 4)


def join_rows(table: pa.Array, ids: pa.ListArray) -> pa.BinaryArray:
    """Per row of ids, the entries of ``table`` at those places, one after the other."""
    ends = np.cumsum(np.append(0, np.asarray(ids.value_lengths().fill_null(0))))
    taken = table.take(ids.flatten())
    if not len(taken):
        return pa.array([b""] * len(ids), pa.binary())
    _, offsets, data = taken.buffers()  # the taken entries lie side by side
    offsets = np.frombuffer(offsets, np.int32)[taken.offset:][ends]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data])


def token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Token bytes by id; ids that no token has stand for nothing."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


def decode(df: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the bytes that the token ids stand for (binary; null ids give none)."""
    at = df.columns.index(ids)

    def start():
        table = token_table(load_ranks(ranks_path))
        return lambda batch: [join_rows(table, batch.column(at))]

    return add_columns(df, "decoded binary", start)


def document_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count of every document, the digest of its ids (decimal, joined by
    spaces) and the digest of the text that the ids decode to."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    docs = read_rows(spark, data_dir, "documents", "doc_id", "text")

    def start():
        ranks = load_ranks(path)
        encoder, tokens = Encoder(ranks), token_table(ranks)
        numbers = pa.array([b"%d " % i for i in range(len(tokens))], pa.binary())
        digest = lambda x: hashlib.sha256(x).hexdigest()

        def compute(batch):
            ids = encoder(utf8(batch.column(1)))
            return [ids.value_lengths().cast(pa.int64()),
                    [digest(x[:-1]) for x in join_rows(numbers, ids).to_pylist()],
                    [digest(x) for x in join_rows(tokens, ids).to_pylist()]]

        return compute

    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start, SLICE).drop("text")
