"""Encode texts into the pieces of a sentencepiece BPE model, each with its place in the text, and decode them.

A text is normalised by the model's compiled character map: at every place the
longest prefix that the map knows is replaced, and each byte of the result
keeps the offset of the text it came from.  Words of the normalised text are
merged pair by pair, best score first; the ends of the pieces, looked up in the
kept offsets, give the bytes of the original text that each piece covers.

Defined results: a NULL text is empty and has no pieces.  A character outside
the vocabulary becomes one piece per byte, of which the last covers the
character; without byte pieces, neighbouring unknown characters are one unknown
piece.  Repeated rows are encoded one by one, and other columns are left out.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.llm import text_arrays as ta

MARK = "▁"  # stands for a space inside pieces
MARK_BYTES = np.frombuffer(MARK.encode(), dtype=np.uint8)
SPACE = 32
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of the model format
BLOCK_BYTES = 1 << 20
NEVER = float("inf")
MAX_KEPT_WORDS, MAX_KEPT_LETTERS = 1 << 19, 48
PIECE_SCHEMA = "doc_id long, ids array<int>, begins array<int>, ends array<int>"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... of every range, one after the other."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


class CharacterMap:
    """The compiled map of a model: a double-array trie of prefixes, then their replacements, each closed by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4)
        self.texts = np.frombuffer(compiled, dtype=np.uint8, offset=4 + size)
        self.closes = np.flatnonzero(self.texts == 0)

    def longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest known prefix at each start (0: none), and where its replacement begins."""
        length, value = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        walking, node, depth = np.arange(len(starts)), np.zeros(len(starts), dtype=np.uint32), 0
        node ^= self._below(self.units[:1])
        while len(walking):
            inside = starts[walking] + depth < len(data)
            walking, node = walking[inside], node[inside]
            byte = data[starts[walking] + depth].astype(np.uint32)
            node = node ^ byte
            unit = self.units[node]
            known = (unit & np.uint32(0x800000FF)) == byte
            walking, node, unit = walking[known], node[known] ^ self._below(unit[known]), unit[known]
            depth += 1
            full = (unit >> np.uint32(8)) & np.uint32(1) == 1
            length[walking[full]] = depth
            value[walking[full]] = self.units[node[full]] & np.uint32(0x7FFFFFFF)
        return length, value

    @staticmethod
    def _below(unit: np.ndarray) -> np.ndarray:
        """Distance from a trie node to its children."""
        return (unit >> np.uint32(10)) << ((unit & np.uint32(1 << 9)) >> np.uint32(6))

    def replace(self, data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The replaced text, and the offset and output length of every stretch replaced or taken over."""
        length, value = self.longest(data, starts)
        taken, free = np.ones(len(starts), dtype=bool), 0
        for k in np.flatnonzero(length > size).tolist():
            if starts[k] >= free:
                free = starts[k] + length[k]
                taken[k + 1:np.searchsorted(starts, free)] = False
        starts, size, length, value = starts[taken], size[taken], length[taken], value[taken]
        mapped = length > 0
        count = np.where(mapped, self.closes[np.searchsorted(self.closes, value)] - value, size)
        at, from_map = ranges(np.where(mapped, value, starts), count), np.repeat(mapped, count)
        out = np.empty(len(at), dtype=np.uint8)
        out[from_map], out[~from_map] = self.texts[at[from_map]], data[at[~from_map]]
        return out, starts, count


class KeptWords(dict):
    """The pieces of words met before; emptied when full."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        found = self.find(word)
        if len(word) <= MAX_KEPT_LETTERS:
            if len(self) >= MAX_KEPT_WORDS:
                self.clear()
            self[word] = found
        return found


class PieceModel:
    """Vocabulary, scores and normalisation of a sentencepiece BPE model."""

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        rules = model.normalizer_spec
        kinds = {p.type for p in model.pieces}
        if model.trainer_spec.model_type != 2 or not rules.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix \
                or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with space marks before words and without user-defined or unused pieces")
        self.character_map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.single_spaces, self.leading_mark = rules.remove_extra_whitespaces, rules.add_dummy_prefix
        self.cost = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}.get
        self.id = {p.piece: k for k, p in enumerate(model.pieces) if p.type == NORMAL}
        self.unknown = next(k for k, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.bytes = [k for k, p in enumerate(model.pieces) if p.type == BYTE]
        self.kinds = [p.type for p in model.pieces]
        self.marked = [p.type == NORMAL and p.piece.startswith(MARK) for p in model.pieces]
        texts = {UNKNOWN: lambda p: model.trainer_spec.unk_surface.encode(), CONTROL: lambda p: b"",
                 BYTE: lambda p: bytes([int(p.piece[3:5], 16)]), NORMAL: lambda p: p.piece.replace(MARK, " ").encode()}
        self.texts = [texts[p.type](p) for p in model.pieces]
        self.numbers = [str(k) for k in range(len(model.pieces))]
        # Where no piece goes on past the end of a word, words are merged one by one.
        apart = MARK in self.id and not any(MARK in p.lstrip(MARK) for p in self.id)
        self.words = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if apart else "(?s).+")
        self.kept = KeptWords(self.pieces)

    def normalised(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The normalised bytes, and for each of them and for their end the offset in ``data``."""
        nothing = np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
        if len(data) == 0:
            return nothing
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.diff(starts, append=len(data))
        out, count = data, size
        if self.character_map:
            out, starts, count = self.character_map.replace(data, starts, size)
        source, begin, end = np.repeat(starts, count), 0, len(data)
        if self.single_spaces:
            space = out == SPACE
            first = np.cumsum(count) - count
            blank = (count == 1) & np.append(space, False)[first]
            if blank.all():
                return nothing
            begin = starts[blank.argmin()]
            keep = ~(space & np.concatenate(([True], space[:-1])))
            out, source = out[keep], source[keep]
        space = np.flatnonzero(out == SPACE)
        wide = np.ones(len(out), dtype=np.int64)
        wide[space] = len(MARK_BYTES)
        place = (np.cumsum(wide) - wide)[space]
        out, source = np.repeat(out, wide), np.repeat(source, wide)
        for k, byte in enumerate(MARK_BYTES):
            out[place + k] = byte
        if self.leading_mark:
            out, source = np.concatenate((MARK_BYTES, out)), np.concatenate(([begin] * len(MARK_BYTES), source))
        while self.single_spaces and out[-len(MARK_BYTES):].tobytes() == MARK_BYTES.tobytes():
            end = source[-len(MARK_BYTES)]
            out, source = out[:-len(MARK_BYTES)], source[:-len(MARK_BYTES)]
        return out, np.append(source, end)

    def merged(self, word: str) -> list[str]:
        """The word's letters, joined pair by pair into pieces: best score first, then leftmost."""
        if len(word) > MAX_KEPT_LETTERS:
            return self._merged_long(word)
        parts, cost = list(word), self.cost
        pairs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < NEVER:
            k = pairs.index(best)
            parts[k] += parts.pop(k + 1)
            del pairs[k]
            if k < len(pairs):
                pairs[k] = cost(parts[k] + parts[k + 1], NEVER)
            if k:
                pairs[k - 1] = cost(parts[k - 1] + parts[k], NEVER)
        return parts

    def _merged_long(self, word: str) -> list[str]:
        """The same with a heap of pairs, so that the time hardly grows faster than the word."""
        parts, n, cost = list(word), len(word), self.cost
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(cost(x, NEVER), k, x) for k, x in enumerate(map(str.__add__, parts, parts[1:]))]
        heapify(pairs)
        while pairs and pairs[0][0] < NEVER:
            _, k, whole = heappop(pairs)
            right = after[k]
            if not parts[k] or right == n or parts[k] + parts[right] != whole:
                continue
            parts[k], parts[right], after[k] = whole, "", after[right]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n:
                    x = parts[left] + parts[after[left]]
                    heappush(pairs, (cost(x, NEVER), left, x))
        return [x for x in parts if x]

    def pieces(self, word: str) -> bytes:
        """Pairs of a piece's id and its length in normalised bytes, as 32-bit numbers."""
        flat: list[int] = []
        for part in self.merged(word):
            size = len(part.encode())
            if part in self.id:
                flat += (self.id[part], size)
            elif self.bytes:
                for byte in part.encode():
                    flat += (self.bytes[byte], 1)
            elif flat and flat[-2] == self.unknown:
                flat[-1] += size
            else:
                flat += (self.unknown, size)
        return array("i", flat).tobytes()

    def encode(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces of a text in UTF-8, and the first byte and the end of what each covers."""
        text, source = self.normalised(data)
        words = self.words.findall(text.tobytes().decode())
        flat = np.frombuffer(b"".join(map(self.kept.__getitem__, words)), dtype=np.int32).reshape(-1, 2)
        ends = np.cumsum(flat[:, 1])
        return flat[:, 0], source[ends - flat[:, 1]], source[ends]

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the marks that encoding puts or would drop at its start."""
        marks = 0
        for k in ids if self.leading_mark or self.single_spaces else ():
            marks += self.marked[k]
            if self.kinds[k] != CONTROL and not (self.single_spaces and self.marked[k] and self.texts[k] == b" "):
                break
        raw = b"".join(map(self.texts.__getitem__, ids))[marks:]
        return raw.decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=2)
def load(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _encode(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    pieces = load(model.value)
    for batch in batches:
        for lo, hi, data, offsets in ta.text_blocks(batch.column(1), BLOCK_BYTES):
            found = [pieces.encode(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            bounds = pa.array(np.cumsum([0] + [len(ids) for ids, _, _ in found]), pa.int32())
            columns = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x).astype(np.int32))) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *columns], names=["doc_id", "ids", "begins", "ends"])


def _decode(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    decode = load(model.value).decode
    for batch in batches:
        texts = [decode(ids.as_py() or []) for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])


def _digest(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    pieces = load(model.value)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for batch in _encode(batches, model):
        ids, bounds = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_pylist()
        texts = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(x) for x in texts], pa.int64()),
             pa.array([digest(",".join(map(pieces.numbers.__getitem__, x))) for x in texts], pa.string()),
             pa.array([digest(pieces.decode(x)) for x in texts], pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_documents(docs: DataFrame, model: Broadcast) -> DataFrame:
    """doc_id, the ``ids`` of the text's pieces, and the bytes ``begins``..``ends`` of the text that each covers.

    ``model`` is the shared content of a model file.
    """
    return _texts(docs).mapInArrow(partial(_encode, model=model), PIECE_SCHEMA)


def decode_documents(encoded: DataFrame, model: Broadcast) -> DataFrame:
    """doc_id and the text of ``ids``; NULL ids give an empty text, bytes that are no UTF-8 a replacement character each."""
    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")) \
        .mapInArrow(partial(_decode, model=model), "doc_id long, text string")


def encoding_digest(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Number of pieces of each text, and hashes of their comma-joined ids and of the text decoded from them."""
    return _texts(docs).mapInArrow(partial(_digest, model=model), DIGEST_SCHEMA)
