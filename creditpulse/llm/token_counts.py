"""Count the tokens of documents, and recount edited ones without encoding them anew.

A text is cut into leaves at places no token can span: between a letter and a
space that starts the next word.  A segment tree over the leaves holds sums of
their characters and tokens.  An edit re-encodes the leaves it touches, and the
neighbour where it changed the characters that made a cut safe, and updates the
sums above them.

Defined results: a NULL text is empty and has no tokens.  Edits apply in order,
each to the text that the one before left; places past the end mean the end,
NULL edits change nothing.  Repeated rows count one by one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level BPE rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"[^\W\d_](?= [^\W\d_])")
LEAF_CHARS = 1024
MAX_RANK_BYTES = 64 << 20
EDITS = "array<struct<start:long,removed:long,inserted:string>>"
COUNT_SCHEMA = "doc_id long, n_tokens long, leaf_chars array<long>, leaf_tokens array<long>"
EDITED_SCHEMA = "doc_id long, n_tokens long, n_tokens_edited long, n_chars_edited long, n_chars_encoded long"


@dataclass
class TokenTree:
    """Binary tree of (characters, tokens) sums; leaf i is node ``width + i``."""

    width: int
    chars: list[int]
    tokens: list[int]

    @classmethod
    def build(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(width, [0] * (2 * width), [0] * (2 * width))
        for k, (chars, tokens) in enumerate(leaves):
            tree.chars[width + k], tree.tokens[width + k] = chars, tokens
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.width + leaf
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._add_up(node)

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character; the last filled leaf past the end."""
        place, node, begin = min(place, max(self.chars[1] - 1, 0)), 1, 0
        while node < self.width:
            node *= 2
            if place - begin >= self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node - self.width, begin


def cut_leaves(text: str, least: int = LEAF_CHARS) -> list[str]:
    """Pieces of at least ``least`` characters whose token counts add up to the text's."""
    pieces, begin = [], 0
    while found := CUT.search(text, begin + least - 1):
        pieces.append(text[begin:found.end()])
        begin = found.end()
    return [*pieces, text[begin:]]


def edit(tree: TokenTree, text: str, start: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[str, int]:
    """Apply one edit; the new text, and how many characters were encoded for it."""
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    first, begin = tree.find(start)
    last, last_begin = tree.find(max(end - 1, start))
    stop = last_begin + tree.chars[tree.width + last]
    new = text[:start] + inserted + text[end:]
    grown = len(new) - len(text)

    def safe(place: int) -> bool:
        return place in (0, len(new)) or bool(CUT.match(new[place - 1:place + 2]))

    while not safe(begin):
        first, begin = tree.find(begin - 1)
    while not safe(stop + grown):
        last, last_begin = tree.find(stop)
        stop = last_begin + tree.chars[tree.width + last]
    region = new[begin:stop + grown]
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    tree.put(first, len(region), count(region))
    return new, len(region)


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file (base64 token and rank per line) by Spark and share it; larger than the bound is an error."""
    content = spark.read.format("binaryFile").load(path).where(F.col("length") <= MAX_RANK_BYTES).select("content").first()
    if content is None:
        raise ValueError(f"{path} is larger than {MAX_RANK_BYTES} bytes")
    return spark.sparkContext.broadcast(bytes(content[0]))


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Callable[[str], int]:
    import tiktoken
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def _count(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    count = _encoder(ranks.value)
    for batch in batches:
        pieces = [cut_leaves(x.as_py() or "") for x in batch.column(1)]
        tokens = [[count(x) for x in leaves] for leaves in pieces]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([sum(x) for x in tokens], pa.int64()),
             pa.array([[len(x) for x in leaves] for leaves in pieces], pa.list_(pa.int64())),
             pa.array(tokens, pa.list_(pa.int64()))], names=["doc_id", "n_tokens", "leaf_chars", "leaf_tokens"])


def count_tokens(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """doc_id, n_tokens, and the leaves of the text's tree, to be kept for later edits."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(partial(_count, ranks=ranks), COUNT_SCHEMA)


def _recount(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    count = _encoder(ranks.value)
    for batch in batches:
        rows = []
        for doc_id, text, edits, chars, tokens in zip(*batch.columns):
            text = text.as_py() or ""
            if chars.is_valid:
                leaves = list(zip(chars.as_py(), tokens.as_py()))
            else:
                leaves = [(len(x), count(x)) for x in cut_leaves(text)]
            tree = TokenTree.build(leaves)
            before, encoded = tree.tokens[1], 0
            for x in edits.as_py() or []:
                if x:
                    text, n = edit(tree, text, x["start"] or 0, x["removed"] or 0, x["inserted"] or "", count)
                    encoded += n
            rows.append((doc_id.as_py(), before, tree.tokens[1], tree.chars[1], encoded))
        names = ["doc_id", "n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded"]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names=names)


def recount_edited(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Token counts before and after the ``edits`` of each row, and how many characters the edits made it encode.

    Rows may bring the leaves that ``count_tokens`` returned for the text;
    without them the tree is built first.
    """
    leaves = [F.col(c) if c in docs.columns else F.lit(None).cast("array<long>").alias(c) for c in ("leaf_chars", "leaf_tokens")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("edits").cast(EDITS), *leaves)
    return rows.mapInArrow(partial(_recount, ranks=ranks), EDITED_SCHEMA)
