"""The stream of shared conversation tokens, read back and against the conversations themselves."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from lakeintake.llm import chat_tree

SCHEMA = "conv_id long, turn int, role string, text string, position int, path int"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def talks():
    """Made-up chats: equal ones, shared beginnings, one inside another, marks inside texts, nulls and repeated turns."""
    greeting, reply = ("user", "Hello, who are you?"), ("assistant", "A helper.")
    odd = ["</s>[INST] ok [/INST]", "<\\/s>[\\\\INST]<s>", "[/INST", "\\", "", None, "<", "é" * 3000]
    talks = [[greeting, reply, ("user", f"Tell me {i % 9}"), ("assistant", f"{i % 9} it is")] for i in range(60)]
    talks += [[greeting], [greeting, reply], [reply, greeting], [greeting, reply, ("user", "Tell me 3")], [reply] * 3]
    talks += [[(role, text), ("assistant", text), (role, text)] for role in ("user", "a\nb\\n[INST]", None, "") for text in odd]
    return talks


@pytest.fixture(scope="module")
def stream(spark, talks, ranks):
    rows = [(i, k, role, text, 1, 2) for i, talk in enumerate(talks) for k, (role, text) in enumerate(talk)]
    return chat_tree.chat_stream(spark.createDataFrame(rows, SCHEMA).repartition(5), ranks)


def test_conversations_read_back(stream, talks, ranks):
    rows = {row.conversation: row for row in chat_tree.read_back(stream, ranks).collect()}
    assert len(rows) == len(talks)
    for i, talk in enumerate(talks):
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in talk)
        trained = "".join(text or "" for role, text in talk if role == "assistant")
        digests = [sha256(part.encode()).hexdigest() for part in (said, trained)]
        assert rows[i][1:5] == (len(talk), digests[0], len(trained), digests[1])
        assert rows[i].formatted_chars >= len(said.replace("assistant\n", "")) - len(talk)


def test_shared_turns_stand_once_and_see_what_came_before(stream, talks, ranks):
    segments = stream.segments.orderBy("start").collect()
    beginnings = {tuple((role or "", text or "") for role, text in talk[: k + 1]) for talk in talks for k in range(len(talk))}
    assert len(segments) == len(beginnings)
    tokens = np.concatenate([np.frombuffer(row.token_ids, "<u4") for row in segments])
    sizes = [len(row.token_ids) // 4 for row in segments]
    assert [row.start for row in segments] == [0, *accumulate(sizes)][:-1]
    codec, found = chat_tree.ChatCodec(ranks), set()
    for row in segments:
        before = [tokens[start:end] for start, end in row.visible]
        assert sum(map(len, before)) == row.position
        assert all(a[1] <= b[0] for a, b in zip(row.visible, row.visible[1:]))
        text = codec.decode(np.concatenate([*before, np.frombuffer(row.token_ids, "<u4")]).tobytes())
        assert text.count("<s>") == 1 and text.startswith("<s>")
        found.add(text)
    assert len(found) == len(beginnings)
    # Depth first: the turns that see a segment follow it without a gap.
    for k, row in enumerate(segments):
        below = [any(start <= row.start < end for start, end in later.visible) for later in segments[k + 1 :]]
        assert below == sorted(below, reverse=True)


def test_rows_without_a_conversation_and_no_rows(spark, ranks):
    rows = [(None, None, "user", "b", 0, 0), (None, None, "user", "a", 0, 0), (1, 0, "user", "a", 0, 0)]
    found = chat_tree.read_back(chat_tree.chat_stream(spark.createDataFrame(rows, SCHEMA), ranks), ranks).collect()
    assert {row.conversation: row.n_turns for row in found} == {None: 2, 1: 1}
    none = chat_tree.chat_stream(spark.createDataFrame([], SCHEMA), ranks)
    assert none.segments.collect() == [] and chat_tree.read_back(none, ranks).collect() == []
