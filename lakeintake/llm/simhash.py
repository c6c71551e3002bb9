"""SimHash near-copies: 64-bit text fingerprints that differ in few bits are linked.

Links are found without comparing pairs. Two fingerprints at distance d meet in a third one that lies
within half of d from both, so each fingerprint is sent to the variants around it and texts that arrive
at the same variant are linked to one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.components import component_roots
from lakeintake.session import work_dir

BITS = 64
SEED = 42
BLOCKS = 4


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bitwise majority of the shingles' XXH64 values, as a signed 64-bit integer; no words give zero."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)]
    votes = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = votes.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column. ASCII letters are lower-cased and ASCII white space parts words."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64())

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _ball(radius: int, bits: range | list[int] = range(BITS)) -> list[int]:
    """Every mask of at most ``radius`` set bits."""
    return [_signed(sum(1 << b for b in flips)) for r in range(radius + 1) for flips in combinations(bits, r)]


def _variants(prints: DataFrame, masks: list[int]) -> DataFrame:
    flips = prints.select("fingerprint", F.explode(F.lit(np.array(masks, np.int64))).alias("mask"))
    return flips.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))


def _may_be_linked(prints: DataFrame, half: int) -> DataFrame:
    """Fingerprints that share a variant within ``half`` once one block of bits is left out.

    For an odd limit of 2 * half + 1, the block that holds one of the differing bits can be left out, and
    at most 2 * half remain. Almost all texts without a near-copy end here, before the wider balls.
    """
    width = BITS // BLOCKS
    parts = []
    for block in range(BLOCKS):
        left_out = range(block * width, (block + 1) * width)
        keep = _signed((1 << BITS) - 1 - sum(1 << b for b in left_out))
        near = _variants(prints, _ball(half, [b for b in range(BITS) if b not in left_out]))
        parts.append(near.select("fingerprint", F.col("variant").bitwiseAND(F.lit(keep)).alias("variant")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    shared = rows.selectExpr("fingerprint", "count(*) OVER (PARTITION BY variant) AS sharing")
    return shared.where("sharing > 1").select("fingerprint").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``fingerprint``, ``hub``) whose chains join exactly what lies within ``max_bits``.

    ``prints`` holds distinct fingerprints. Everything that arrives at a variant is linked to the smallest
    fingerprint within half the limit of it, so a group of any size gives links in proportion, not pairs.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    if far > near:
        prints = _may_be_linked(prints, near).checkpoint()
    hubs = _variants(prints, _ball(near)).groupBy("variant").agg(F.min("fingerprint").alias("hub"))
    met = _variants(prints, _ball(far)).join(hubs, "variant")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub")))
    return met.where(apart.between(1, max_bits)).select("fingerprint", "hub").distinct()


def near_copies(docs: DataFrame, id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id``, ``fingerprint`` (bigint) and ``component_id`` of every row.

    ``component_id`` is the smallest id that the row reaches over links of at most ``max_bits`` differing
    bits, its own included. Equal texts have equal fingerprints and form one node, however many they are.
    Null and empty texts have fingerprint zero. Rows with a null id take part and get the group's
    smallest id, or null if it has none.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), fingerprints(F.col(text), shingle_words).alias("fingerprint"))
    rows = rows.checkpoint()
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = component_roots(fingerprint_links(firsts.select("fingerprint"), max_bits))
    roots = roots.withColumnRenamed("node", "fingerprint")
    groups = firsts.join(roots, "fingerprint").groupBy("root").agg(F.min("first").alias("group_first"))
    members = firsts.join(roots.join(groups, "root"), "fingerprint", "left")
    members = members.select("fingerprint", F.coalesce("group_first", "first").alias("component_id"))
    return rows.join(members, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Keeps the row with the smallest id of each group of near-copies; rows with a null id stay."""
    groups = near_copies(docs.where(F.col(id).isNotNull()), id, text, shingle_words, max_bits)
    copies = groups.where(F.col(id) != F.col("component_id")).select(id)
    return docs.join(copies, id, "left_anti")
