"""Chat formatting in which conversations share the tokens of equal beginnings.

Conversations that start with the same turns form a tree. Its turns are laid out once, depth first, in one long
stream of tokens. A token keeps the position it has in its own conversation, and may attend to the turns before it
there, which are given as a few intervals of the stream.

A turn of the assistant is its text and ``</s>``; any other is ``[INST]``, its role, a line break, its text and
``[/INST]``. ``<s>`` stands before the first turn. These marks have token ids of their own, after the vocabulary's.
Where a text contains a mark, a backslash goes in behind its first character (and one more if there are some).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeintake.llm.byte_bpe import Codec
from lakeintake.session import run_folder, work_dir

START, END, OPEN, CLOSE = MARKS = ("<s>", "</s>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"
PLAIN_MARK = re.compile(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])")
ESCAPED_MARK = re.compile(r"(<)\\(?=\\*/?s>)|(\[)\\(?=\\*/?INST\])")
TURN = re.compile(r"(?:<s>)?(?:\[INST\](.*?)\n(.*)\[/INST\]|(.*)</s>)", re.DOTALL)
PARTITION_BITS = 33  # of the numbers that Spark gives to rows in order


def escaped(text: str) -> str:
    """The text without any string that the template uses as a mark."""
    return PLAIN_MARK.sub(r"\g<0>\\", text)


def unescaped(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1\2", text)


def parsed_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text, trained = TURN.fullmatch(formatted).groups()
    if trained is not None:
        return TRAINED_ROLE, unescaped(trained)
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(role)), unescaped(text)


class ChatCodec:
    """Token ids of formatted turns."""

    def __init__(self, ranks: bytes):
        self.codec = Codec(ranks)
        first = max(self.codec.bytes_of, default=-1) + 1
        self.ids = {mark: np.uint32(first + i).tobytes() for i, mark in enumerate(MARKS)}
        self.first = first

    def encode(self, role: str | None, text: str | None, first: bool) -> tuple[bytes, int, int]:
        """Packed ids of a turn, and the range of them that is trained."""
        start = self.ids[START] if first else b""
        body = self.codec.encode(escaped(text or ""))
        if role == TRAINED_ROLE:
            return start + body + self.ids[END], len(start) // 4, (len(start) + len(body)) // 4
        name = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
        return start + self.ids[OPEN] + self.codec.encode(escaped(name) + "\n") + body + self.ids[CLOSE], 0, 0

    def decode(self, ids: bytes) -> str:
        """The formatted text that packed ids stand for."""
        tokens, out, at = np.frombuffer(ids, "<u4"), [], 0
        for place in np.flatnonzero(tokens >= self.first):
            out += [self.codec.decode(ids[4 * at : 4 * place]), MARKS[tokens[place] - self.first].encode()]
            at = place + 1
        return b"".join([*out, self.codec.decode(ids[4 * at :])]).decode("utf-8")


@lru_cache(maxsize=1)
def _chat_codec(ranks: bytes) -> ChatCodec:
    """One codec per Python worker."""
    return ChatCodec(ranks)


class ChatStream(NamedTuple):
    """``segments``: one row for each different beginning of conversations, holding its last turn's tokens.

    ``start`` is the place of the first token in the stream and ``position`` its place in the conversation; the
    others follow one by one. ``visible`` lists the intervals of the stream (``start``, ``end``) that all of them may
    attend to, from the first turn on, besides the tokens of their own turn up to themselves. ``trained_from`` and
    ``trained_to`` mark the tokens that count for the loss.

    ``members``: the segments (by ``start``) that make up every conversation (``conversation``).
    """

    segments: DataFrame
    members: DataFrame


def _encoded_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """The turns' tokens, and a digest (``node``) of each conversation up to there.

    A task reads its conversations turn by turn, so that a long one needs no more memory than a short one.
    """
    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, last, node, position = _chat_codec(ranks), None, b"", 0
        for batch in batches:
            rows = []
            names = batch.column("conversation")
            for name, role, text in zip(names.to_pylist(), *(batch.column(x).to_pylist() for x in ("role", "text"))):
                if not node or name != last:
                    last, node, position = name, b"", 0
                ids, trained_from, trained_to = codec.encode(role, text, first=not node)
                node = blake2b(node + ids, digest_size=16).digest()
                rows.append((node, position, len(ids) // 4, ids, trained_from, trained_to))
                position += len(ids) // 4
            columns = [names, *(pa.array(column) for column in zip(*rows))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in fields])

    fields = [
        f"conversation {turns.schema['conversation'].dataType.simpleString()}",
        *("node binary", "position long", "size long", "token_ids binary", "trained_from long", "trained_to long"),
    ]
    return ordered.mapInArrow(encode, ", ".join(fields))


def _branch_starts(nodes: DataFrame) -> DataFrame:
    """Where the turns that a path adds to the stream begin there: all that earlier paths add comes before.

    Paths are numbered by Spark partition and place in it, so sums run within partitions and over their totals.
    """
    own = nodes.groupBy("path").agg(F.sum("size").alias("size"), F.min("position").alias("first_position"))
    own = own.withColumn("part", F.shiftright("path", PARTITION_BITS))
    earlier = Window.partitionBy("part").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    parts = own.groupBy("part").agg(F.sum("size").alias("size"))  # one row for each partition of the paths
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier_parts), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    return own.withColumn("within", within).join(parts, "part").select(
        "path", "first_position", (F.col("part_start") + F.col("within")).alias("branch_start")
    )


def chat_stream(
    table: DataFrame,
    ranks: bytes,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> ChatStream:
    """Formats all conversations; ``ranks`` is the content of a byte-level BPE vocabulary.

    Turns are taken in the order of ``turn``, null first, equal ones by role and text; repeated rows are turns of
    their own. Null roles and texts count as empty. Rows without a conversation form one of their own.
    """
    spark = table.sparkSession
    work_dir(spark)
    names = {"conversation": conversation, "turn": turn, "role": role, "text": text}
    turns = _encoded_turns(table.select(*(table[old].alias(new) for new, old in names.items())), ranks)
    folder = run_folder(spark, "chat_turns")
    turns.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    turns = spark.read.parquet(folder)

    # A path leads from a first turn to the last one of some conversation; equal conversations have one path.
    steps = F.sort_array(F.collect_list(F.struct("position", "node", "size", "row"))).alias("steps")
    whole = turns.groupBy("conversation").agg(F.max_by("node", "position").alias("end"), steps)
    paths = whole.groupBy("end").agg(F.any_value("steps").alias("steps")).orderBy("steps.node")
    paths = paths.select(F.monotonically_increasing_id().alias("path"), "steps").checkpoint()
    steps = paths.select("path", F.inline("steps"))

    # In this order a turn belongs to the first path through it, and the turns of one path stand together.
    nodes = steps.groupBy("node").agg(
        F.min("path").alias("path"), *(F.min(name).alias(name) for name in ("position", "size", "row"))
    )
    start = F.col("branch_start") + F.col("position") - F.col("first_position")
    nodes = nodes.join(_branch_starts(nodes), "path").withColumn("start", start).checkpoint()

    reached = steps.select(F.col("path").alias("reader"), "node").join(nodes, "node").where("reader <> path")
    end = F.max(F.col("start") + F.col("size")).alias("end")
    spans = reached.groupBy("reader", "path").agg(F.min("position").alias("position"), F.min("start").alias("start"), end)
    seen = F.sort_array(F.collect_list(F.struct("position", "start", "end")))
    outer = F.transform(seen, lambda span: F.struct(span["start"], span["end"])).alias("outer")
    outer = spans.groupBy(F.col("reader").alias("path")).agg(outer)

    inner = F.array(F.struct(F.col("branch_start").alias("start"), F.col("start").alias("end")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    visible = F.concat(F.coalesce("outer", none), F.when(F.col("start") > F.col("branch_start"), inner).otherwise(none))
    places = nodes.join(outer, "path", "left").select("row", "start", visible.alias("visible"))
    tokens = turns.select("row", "position", "token_ids", "trained_from", "trained_to")
    members = turns.select("conversation", "node").join(nodes.select("node", "start"), "node").drop("node")
    return ChatStream(tokens.join(places, "row").drop("row"), members)


def read_back(stream: ChatStream, ranks: bytes) -> DataFrame:
    """What each conversation in the stream says, as counts and digests.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256`` the text of all
    tokens that count for the loss, of which there are ``loss_chars``. ``formatted_chars`` includes all marks.
    """
    tokens = stream.members.join(stream.segments.drop("visible"), "start")
    ordered = tokens.repartition("conversation").sortWithinPartitions("conversation", "position")
    fields = [
        f"conversation {stream.members.schema['conversation'].dataType.simpleString()}",
        *("n_turns long", "turns_sha256 string", "loss_chars long", "loss_sha256 string", "formatted_chars long"),
    ]

    key = to_arrow_type(stream.members.schema["conversation"].dataType)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, state = _chat_codec(ranks), None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conversation"] != state[0]:
                    done += [state] if state else []
                    state = [row["conversation"], 0, sha256(), 0, sha256(), 0]
                formatted = codec.decode(row["token_ids"])
                role, text = parsed_turn(formatted)
                trained = unescaped(codec.decode(row["token_ids"][4 * row["trained_from"] : 4 * row["trained_to"]]))
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(trained)
                state[4].update(trained.encode())
                state[5] += len(formatted)
            yield table(done)
        if state:
            yield table([state])

    def table(done: list[list]) -> pa.RecordBatch:
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done]
        columns = list(zip(*rows)) or [[]] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    names = [field.split()[0] for field in fields]
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return ordered.mapInArrow(read, ", ".join(fields))
