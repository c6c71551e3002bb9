"""Byte-level BPE: exact encoding and decoding of whole texts.

The encoder does not replay merges. Every byte is mapped to the Latin-1 character of the same value, so
one Aho-Corasick automaton over the vocabulary finds all tokens that match anywhere in a piece. Encoding
takes the longest match at each position and steps back to a shorter one when the token cannot stand
beside its left neighbour in a merge result. Whether two tokens can be adjacent is a property of the pair
alone and is remembered; positions that led nowhere are marked, so the work is linear in the text.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode White_Space, which the split pattern's \s stands for.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
# A run of white space always belongs to what follows it, so the split pattern never matches across the
# start of such a run and each segment can be encoded (and remembered) alone.
SEGMENTS = re.compile(rf"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# Code points of letters and numbers that came after Unicode 16, whose classes tiktoken uses.
LATER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
LATER_NUMBERS = """
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
# A segment, a piece or a pair of tokens takes about 200 bytes to remember.
REMEMBERED = 250_000
REMEMBERED_PIECES = 25_000
LONGEST_REMEMBERED = 64


def _as_set(later: str) -> str:
    """A regular expression's set of the listed code points."""
    return "[" + re.sub(r"[0-9A-F]+", lambda code: f"\\U{int(code[0], 16):08X}", later).replace(" ", "").replace("\n", "") + "]"


def read_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file's content, from any file system that Spark can read."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


class Codec:
    """Encodes and decodes with one vocabulary of ``token rank`` lines (base64 tokens)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bytes_of = {rank: token for token, rank in self.rank.items()}
        classes = {r"[^\s": f"[^{WHITE_SPACE}", r"\S": f"[^{WHITE_SPACE}]", r"\s": f"[{WHITE_SPACE}]"}
        classes |= {r"\p{L}": rf"[\p{{L}}--{_as_set(LATER_LETTERS)}]", r"\p{N}": rf"[\p{{N}}--{_as_set(LATER_NUMBERS)}]"}
        for short, plain in classes.items():
            pattern = pattern.replace(short, plain)
        self.pattern = regex.compile(pattern, regex.V1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.segments: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.lengths = np.zeros(max(self.bytes_of, default=0) + 1, np.int64)
        self.lengths[list(self.bytes_of)] = [len(token) for token in self.bytes_of.values()]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.joined = np.frombuffer(b"".join(self.bytes_of[rank] for rank in sorted(self.bytes_of)), np.uint8)
        self.automaton = ahocorasick.Automaton()
        merged = {token for token, rank in self.rank.items() if self._learn_halves(token, rank)}
        self.length_of = {rank: len(token) for token, rank in self.rank.items()}
        self.shorter: dict[int, int] = {}  # the longest other token that a token starts with
        for token in merged:
            self.automaton.add_word(token.decode("latin-1"), self.rank[token])
            starts = (token[:end] for end in range(len(token) - 1, 0, -1))
            if (start := next((x for x in starts if x in merged), None)) is not None:
                self.shorter[self.rank[token]] = self.rank[start]
        self.automaton.make_automaton()

    def _learn_halves(self, token: bytes, rank: int) -> bool:
        """Finds the last merge that makes ``token``; false if merging its bytes ends elsewhere."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [(self.rank.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, i = min(merges)
            if best >= rank:
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            self.halves[rank] = (self.rank[parts[0]], self.rank[parts[1]])
        return True

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens keeps them apart.

        Undoes the later merge of the two sides step by step; a merge across the border that would have
        come before the undone one shows that the pair never stands side by side.
        """
        key = (left, right)
        known = self.adjacent.get(key)
        if known is not None:
            return known
        limit, apart = len(self.rank) + 1, True
        while apart:
            across = self.rank.get(self.bytes_of[left] + self.bytes_of[right])
            if across is not None and across < limit:
                apart = False
            elif left > right and left in self.halves:
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                limit, right = right + 1, self.halves[right][0]
            elif left in self.halves:
                limit, left = left, self.halves[left][1]
            else:
                break
        if len(self.adjacent) >= REMEMBERED:
            self.adjacent.clear()
        self.adjacent[key] = apart
        return apart

    def _longest(self, chars: str, at: int) -> int:
        return next(self.automaton.iter_long(chars, at))[1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        chars, n, at = piece.decode("latin-1"), len(piece), 0
        tokens: list[int] = []
        dead = set()  # positions from which the rest cannot be reached
        token = self._longest(chars, at)
        while at < n:
            end = at + self.length_of[token]
            if end not in dead and (not tokens or self._can_follow(tokens[-1], token)):
                tokens.append(token)
                at = end
                if at < n:
                    token = self._longest(chars, at)
            elif token in self.shorter:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= self.length_of[token]
        return tokens

    def _encode_segment(self, segment: str) -> bytes:
        if segment[segment[0] == " " :].isalpha():  # one match of the split pattern
            return array("I", self.encode_piece(segment.encode("utf-8"))).tobytes()
        out = []
        for piece in self.pattern.findall(segment):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("I", self.encode_piece(piece.encode("utf-8"))).tobytes()
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(self.pieces) >= REMEMBERED_PIECES:
                        self.pieces.clear()
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        known, out = self.segments, []
        for segment in SEGMENTS.findall(text):
            ids = known.get(segment)
            if ids is None:
                ids = self._encode_segment(segment)
                if len(segment) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[segment] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        shift = self.starts[tokens] - ends + lengths
        return self.joined[np.repeat(shift, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=1)
def _codec(ranks: bytes, pattern: str) -> Codec:
    """One codec per Python worker, kept from task to task with what it remembers."""
    return Codec(ranks, pattern)


def with_token_ids(
    docs: DataFrame, ranks: bytes, text: str = "text", output: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Adds the ids of every whole text, packed as little-endian unsigned 32-bit integers.

    Null texts count as empty and give no ids. A column already named ``output`` is replaced.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks, pattern)
        return pa.array([codec.encode(value.as_py() or "") for value in texts], pa.binary())

    return docs.withColumn(output, encode(docs[text]))


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(ranks, SPLIT_PATTERN)
        return pa.array([codec.decode(value.as_py() or b"") for value in packed], pa.binary())

    return decode(ids)
