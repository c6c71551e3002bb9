"""Which tokens of two tokenizers stand for the same stretch of text.

A text is split by a byte-level BPE vocabulary and by a piece vocabulary. Wherever tokens of both end at the same
byte, the text is cut into groups. To label them, every token points to the token of the other side that reaches
farthest to the right among those it overlaps. Jumping along these pointers, twice as far each time, brings all
tokens of a group to its last one.
"""

from __future__ import annotations

import ctypes
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lakeintake.llm.byte_bpe import WHITE_SPACE
from lakeintake.session import run_folder

SPACE = "▁"
WORD = " a"
# Bytes that a byte-level vocabulary shows as themselves; the others follow in order from U+0100 on.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Both sides always begin a token at a space that follows anything but white space, so what stands between two such
# places is split alike in every text.
SEGMENTS = re.compile(rf" *[^ ]*(?:(?<=[{WHITE_SPACE.replace(' ', '')}]) +[^ ]*)*")
ENDS_WITH_SPACE = re.compile(rf"[{WHITE_SPACE}]\Z")
REMEMBERED = 400_000  # segments whose tokens a task keeps at hand
BLOCK_BYTES = 250_000  # bytes of text handled at a time
BLOCK_ROWS = 256  # rows whose links are listed at a time
LOOSE_GROUP = 64  # links above which equal tokens of a group are counted together
TOKEN_BITS = 20  # a pair of token ids is held as one number
COMMON_PAIRS = 1_000_000  # most pairs that every task gets with their counts; others are joined
BLOCK_PAIRS = 500_000  # pairs counted at a time

TOKENS = "struct<first:binary,second:binary,group_count:int,groups:string>"
LINKS = "struct<count:bigint,best:bigint,docs:bigint,rare:array<struct<pair:bigint,times:bigint>>>"


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Counts up from every start, ``lengths`` steps each."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def group_ends(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of both sides, by the byte where they end: the number of the second token that ends their group."""
    count = len(second_ends)
    # The second side comes first. A token that ends where one of the second side does points to that one.
    right = np.concatenate([count + np.searchsorted(first_ends, second_ends), np.searchsorted(second_ends, first_ends)])
    last = np.flatnonzero(first_ends[right[:count] - count] == second_ends)
    right[last] = last
    while True:
        further = right[right]
        if (further == right).all():
            return right[count:], right[:count]
        right = further


def _packed(ids: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Ids as unsigned 32-bit integers, shifted by a bit that marks the last one of each group."""
    tokens = ids.astype(np.uint32) << 1
    tokens[np.cumsum(sizes) - 1] |= 1
    places = pa.py_buffer((4 * offsets).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, places, pa.py_buffer(tokens)])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and how many make up each group."""
    tokens = np.frombuffer(b"".join(column.to_pylist()), np.uint32)
    return (tokens >> 1).astype(np.int64), np.diff(np.flatnonzero(tokens & 1), prepend=-1)


class Aligner:
    """Splits texts by both tokenizers, and remembers the tokens and groups of the segments it has seen."""

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        self.first = Tokenizer.from_str(byte_bpe.decode("utf-8"))
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        others = (b for b in range(256) if b not in PLAIN_BYTES)
        byte_of = {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        spelt = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            spelt[i] = bytes(byte_of.get(char, 0) for char in token)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("pieces that reach from one word into the next are not supported")
        self.spelt = spelt, [self._piece_bytes(i, name) for i, name in enumerate(names)]
        self.lengths = [np.array([len(token) for token in side]) for side in self.spelt]
        ids = range(max(map(len, self.spelt)))
        self.written = {mark: np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;"}
        self._forget()

    def _piece_bytes(self, i: int, name: str) -> bytes:
        return bytes([int(name[1:-1], 16)]) if self.second.is_byte(i) else name.replace(SPACE, " ").encode("utf-8")

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.lists = [array("i") for _ in range(4)]  # ids of both sides, and how many make up each group
        self.ends = [array("q", [0]) for _ in range(4)]

    def _add(self, segments: list[str], lists: list[array], stops: list[np.ndarray]) -> None:
        known = len(self.ends[0]) - 1
        self.numbers.update(zip(segments, range(known, known + len(segments))))
        for ends, known, stop, added in zip(self.ends, self.lists, stops, lists):
            ends.extend((len(known) + stop).tolist())
            known.extend(added)

    def _learn(self, segments: list[str]) -> None:
        """Tokenizes joined segments; where the tokens do not spell a segment, it gets none."""
        text = "".join(segments)
        whole = text.encode("utf-8")
        ids = self.first.encode(text, add_special_tokens=False).ids, self.second.encode(text[1:])
        if any(b"".join(map(spelt.__getitem__, side)) != whole for spelt, side in zip(self.spelt, ids)):
            if len(segments) == 2 and segments[0] == WORD:
                self._add(segments[1:], [array("i")] * 4, [np.zeros(1, np.int64)] * 4)
            else:
                for segment in segments:
                    self._learn([WORD, segment])
            return
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(self.lengths, ids)]
        labels = group_ends(*ends)
        last = np.flatnonzero(labels[1] == np.arange(len(labels[1])))
        sizes = [np.bincount(np.searchsorted(last, side)) for side in labels]
        cuts = np.cumsum([len(segment.encode("utf-8")) for segment in segments])
        stops = [np.searchsorted(places, cuts, "right") for places in (*ends, ends[1][last], ends[1][last])]
        self._add(segments, [array("i", side) for side in (*ids, *map(np.ndarray.tolist, sizes))], stops)

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The tokens and groups of every text, as ``with_token_groups`` describes them."""
        split = [[part for part in SEGMENTS.findall(" " + text) if part] if text else [] for text in texts]
        new = set(chain.from_iterable(split)) - self.numbers.keys()
        if len(new) + len(self.numbers) > REMEMBERED:
            self._forget()
            new = set(chain.from_iterable(split))
        # White space at the end of a text is split in another way than before a word, so it is looked at alone.
        last = {segment for segment in new if ENDS_WITH_SPACE.search(segment)}
        if new - last:
            self._learn(list(new - last))
        for segment in last:
            self._learn([WORD, segment])
        counts = np.array([len(parts) for parts in split], np.int64)
        numbers = np.array(list(map(self.numbers.__getitem__, chain.from_iterable(split))), np.int64)
        # Every segment has tokens, unless they fail to spell it. Then its text has none.
        empty = np.diff(np.frombuffer(self.ends[0], np.int64))[numbers] == 0
        failed = np.bincount(np.repeat(np.arange(len(split)), counts), empty, len(split)) > 0
        numbers, counts = numbers[~np.repeat(failed, counts)], np.where(failed, 0, counts)
        flat, offsets = [], []
        for known, ends in zip(self.lists, self.ends):
            ends = np.frombuffer(ends, np.int64)
            lengths = ends[numbers + 1] - ends[numbers]
            flat.append(np.frombuffer(known or array("i", [0]), np.int32)[_ranges(ends[numbers], lengths)])
            offsets.append(np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *counts])])
        groups = pa.array(self._group_texts(*flat, offsets[0] + offsets[1]), pa.string())
        packed = [_packed(*side) for side in zip(flat[:2], flat[2:], offsets)]
        columns = [*packed, pa.array(np.diff(offsets[2]).astype(np.int32)), groups]
        return pa.StructArray.from_arrays(columns, ["first", "second", "group_count", "groups"])

    def _group_texts(self, first: np.ndarray, second: np.ndarray, p: np.ndarray, q: np.ndarray, cuts: np.ndarray) -> list[str]:
        """The groups of every text, written out. Texts end after so many tokens of both sides as ``cuts`` says."""
        first_end, second_end = np.cumsum(p, dtype=np.int64), np.cumsum(q, dtype=np.int64)
        parts = np.empty(len(first) + len(second), object)
        parts[np.arange(len(first)) + np.repeat(second_end - q, p)] = self.written[","][first]
        parts[np.arange(len(second)) + np.repeat(first_end, q)] = self.written[","][second]
        parts[first_end - 1 + second_end - q] = self.written["|"][first[first_end - 1]]
        parts[first_end + second_end - 1] = self.written[";"][second[second_end - 1]]
        return ["".join(parts[i:j].tolist())[:-1] for i, j in pairwise(cuts.tolist())]


def with_token_groups(docs: DataFrame, text: str, byte_bpe: bytes, pieces: bytes, output: str = "tokens") -> DataFrame:
    """Adds the struct ``output`` with the tokens of both sides and their ``groups``, of which there are ``group_count``.

    ``groups`` reads ``1,2|3;4|5,6``: ids of the first side, a bar, ids of the second side. ``first`` and ``second``
    hold each side's tokens as little-endian unsigned 32-bit integers: twice the id, plus one at the end of a group.
    All is empty if the text is null or empty, or if either side's tokens do not spell a space and the text. A column
    already named ``output`` is replaced.
    """
    docs = docs.select(*(docs[name] for name in docs.columns if name != output))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_bpe, pieces)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            starts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES, prepend=-1))
            for start, stop in pairwise([*starts.tolist(), len(batch)]):
                block = batch.slice(start, stop - start)
                tokens = aligner.align(block.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*block.columns, tokens], [*block.schema.names, output])
        del aligner
        release_memory()

    return docs.mapInArrow(align, StructType([*docs.schema, *StructType.fromDDL(f"`{output}` {TOKENS}")]))


def text_pairs(tokens: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of linked token ids in each text, in order: number of the text, pair, and how often it is linked.

    The pairs of a long group come on their own, so a pair can stand there more than once.
    """
    first, second, counts = tokens.flatten()[:3]
    text = np.repeat(np.arange(len(tokens)) << 2 * TOKEN_BITS, counts.to_numpy(zero_copy_only=False))
    (a, p), (b, q) = _unpacked(first), _unpacked(second)
    a_start, b_start, few = np.cumsum(p) - p, np.cumsum(q) - q, p * q <= LOOSE_GROUP
    left = np.repeat(text[few], p[few]) | a[_ranges(a_start[few], p[few])] << TOKEN_BITS
    right = np.repeat(q[few], p[few])
    pairs = np.repeat(left, right) | b[_ranges(np.repeat(b_start[few], p[few]), right)]
    keys, times = ([part] for part in np.unique(pairs, return_counts=True))
    for g in np.flatnonzero(~few):
        ours, our_times = np.unique(a[a_start[g] : a_start[g] + p[g]], return_counts=True)
        theirs, their_times = np.unique(b[b_start[g] : b_start[g] + q[g]], return_counts=True)
        keys.append((text[g] | ours[:, None] << TOKEN_BITS | theirs).ravel())
        times.append(np.outer(our_times, their_times).ravel())
    found, total = np.concatenate(keys), np.concatenate(times)
    if len(keys) > 1:
        order = np.argsort(found, kind="stable")
        found, total = found[order], total[order]
    return found >> 2 * TOKEN_BITS, found & ((1 << 2 * TOKEN_BITS) - 1), total


def release_memory() -> None:
    """Gives freed memory back to the system, as Python workers live on after a task: Arrow's, then the C library's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of a few rows each, so that no large batch is kept while the next one comes in."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.take(pa.array(range(start, min(start + BLOCK_ROWS, len(batch)))))
        del batch
        release_memory()


def pair_counts(coded: DataFrame, tokens: str) -> DataFrame:
    """For every linked pair of token ids: ``pair``, ``docs`` (rows with that link) and ``best``.

    ``best`` marks the pairs that most rows have among those with the same first token, ties included. Tasks count
    before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "docs"])

        waiting: list[np.ndarray] = []
        for batch in _row_blocks(batches):
            text, pairs, _ = text_pairs(batch.column(0))
            other = np.ones(len(pairs), bool)
            other[1:] = (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1])
            waiting.append(pairs[other])
            if sum(map(len, waiting)) >= BLOCK_PAIRS:
                yield merged()
        if waiting:
            yield merged()

    counts = coded.select(tokens).mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    first = F.shiftright("pair", TOKEN_BITS).alias("first")
    counts = counts.select("pair", "docs", first).checkpoint()
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _common(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A number of documents that at most ``most`` pairs reach, and these pairs in order."""
    sizes = counts.groupBy(F.length(F.bin("docs")).alias("digits")).count().collect()  # 64 rows at most
    least, total = 62, 0
    for digits, count in sorted(((row.digits, row["count"]) for row in sizes), reverse=True):
        total += count
        if total > most:
            break
        least = digits - 1
    found = counts.where(F.col("docs") >= 1 << least).toPandas().sort_values("pair")
    return 1 << least, *(found[name].to_numpy() for name in ("pair", "docs", "best"))


def with_link_counts(coded: DataFrame, tokens: str, output: str = "links", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Replaces ``tokens`` by the struct ``output``, with the number of links of every text in ``count``.

    ``best`` counts the links that most rows have among those of the same first token, ties included. ``docs`` is
    the sum over links of how many rows have them. Rows are counted over the whole table, which is written to the
    shared run folder first, as it is read twice. Most links are of common pairs, whose counts every task gets
    (``common_pairs`` at most). The others are joined.
    """
    spark, folder = coded.sparkSession, run_folder(coded.sparkSession, "token_links")
    kept = F.struct(*(coded[name] for name in coded.columns if name not in (tokens, output)))
    ids = coded[tokens].dropFields("groups")
    coded.select(F.monotonically_increasing_id().alias("row"), kept.alias("kept"), ids.alias("tokens")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = pair_counts(rows, "tokens")
    least, pairs, docs, best = _common(counts, common_pairs)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _row_blocks(batches):
            text, pair, times = text_pairs(batch.column("tokens"))
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
            known_docs, known_best = np.zeros((2, len(pair)), np.int64)
            known_docs[known], known_best[known] = docs[place[known]], best[place[known]]
            totals = [np.bincount(text, x, len(batch)) for x in (times, times * known_best, times * known_docs)]
            rare = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known])], ["pair", "times"])
            offsets = np.searchsorted(text[~known], np.arange(len(batch) + 1)).astype(np.int32)
            columns = [*(pa.array(x.astype(np.int64)) for x in totals), pa.ListArray.from_arrays(pa.array(offsets), rare)]
            links = pa.StructArray.from_arrays(columns, ["count", "best", "docs", "rare"])
            yield pa.RecordBatch.from_arrays([*batch.select(["row", "kept"]).columns, links], ["row", "kept", "links"])

    fields = [rows.schema["row"], rows.schema["kept"], *StructType.fromDDL(f"links {LINKS}")]
    loose = rows.mapInArrow(look_up, StructType(fields)).select("*", F.explode_outer("links.rare").alias("rare"))
    # Texts without rare pairs get keys of their own, so that they do not meet in one task.
    loose = loose.withColumn("pair", F.coalesce("rare.pair", -1 - F.col("row")))
    joined = loose.join(counts.where(F.col("docs") < least), "pair", "left")
    times = F.coalesce("rare.times", F.lit(0))
    found = joined.groupBy("row").agg(
        F.any_value("kept").alias("kept"),
        F.any_value("links.count").alias("count"),
        (F.any_value("links.best") + F.sum(F.when(F.col("best"), times).otherwise(0))).alias("best"),
        (F.any_value("links.docs") + F.sum(times * F.coalesce("docs", F.lit(0)))).alias("docs"),
    )
    return found.select("kept.*", F.struct("count", "best", "docs").alias(output))
