"""Links between the tokens of two tokenizers against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakeintake.llm import token_links

SCHEMA = "doc_id long, text string, tokens int, links int, row int, kept int"


@pytest.fixture(scope="module")
def models():
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return [open(file, "rb").read() for file in files]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, control strings, long runs that both sides cut differently, and mixtures."""
    chosen = random.Random(4)
    parts = ["a", "ab ", "é", "\u3000", "\r\n", "\x85", "  \n  ", "The ", "12", " \n", "中文", "!!", "\t", "  ", "'s", "\x1c", "😀", "ing", "A", "<s>", "-" * 7]
    mixed = ["".join(chosen.choices(parts, k=chosen.randint(1, 200))) for _ in range(50)]
    return [None, "", " ", "▁", "<|endoftext|></s>", "x" * 3001, " " + "=" * 997, "ab" * 70, "the fox " * 30] + ["b▁ c d▁"] + mixed + mixed[:9]


def groups_by_hand(both, text):
    """Pairs of id lists between the byte places where tokens of both sides end; the whole text is split at once."""
    ids = both.first.encode(" " + text, add_special_tokens=False).ids, both.second.encode(text)
    if any(b"".join(spelt[i] for i in side) != f" {text}".encode() for side, spelt in zip(ids, both.spelt)):
        return
    ends = [list(accumulate(len(spelt[i]) for i in side)) for side, spelt in zip(ids, both.spelt)]
    before = 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        yield [[i for i, end in zip(side, places) if before < end <= cut] for side, places in zip(ids, ends)]
        before = cut


@pytest.mark.parametrize("common_pairs", [1_000_000, 40, 0])
def test_links_equal_brute_force(spark, models, texts, common_pairs):
    docs = spark.createDataFrame([(i, text, 1, 2, 3, 4) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    coded = token_links.with_token_groups(docs, "text", *models).withColumn("groups", F.col("tokens.groups"))
    rows = {row.doc_id: row for row in token_links.with_link_counts(coded, "tokens", common_pairs=common_pairs).collect()}
    assert len(rows) == len(texts) and set(rows[0].asDict()) == {"doc_id", "text", "row", "kept", "groups", "links"}

    both = token_links.Aligner(*models)
    groups = [list(groups_by_hand(both, text)) if text else [] for text in texts]
    links = [Counter((a, b) for first, second in found for a in first for b in second) for found in groups]
    docs_with = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), count in docs_with.items():
        most[a] = max(most.get(a, 0), count)
    for i, found in enumerate(links):
        assert rows[i].groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[i])
        best = sum(n for pair, n in found.items() if docs_with[pair] == most[pair[0]])
        assert tuple(rows[i].links) == (found.total(), best, sum(n * docs_with[pair] for pair, n in found.items())), texts[i]
    assert not links[3] and links[4]


def test_long_groups_give_the_same_pairs(models, texts, monkeypatch):
    tokens = token_links.Aligner(*models).align(texts)
    totals = []
    for size in (token_links.LOOSE_GROUP, 1):
        monkeypatch.setattr(token_links, "LOOSE_GROUP", size)
        total = Counter()
        for text, pair, times in zip(*map(list, token_links.text_pairs(tokens))):
            total[text, pair] += times
        totals.append(total)
    assert totals[0] == totals[1]


def test_empty_table(spark, models):
    coded = token_links.with_token_groups(spark.createDataFrame([], SCHEMA), "text", *models)
    assert token_links.with_link_counts(coded, "tokens").collect() == []


def test_freed_memory_goes_back_to_the_system():
    def resident():
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [bytes(2000) for _ in range(100_000)]
    last = blocks[-1]  # keeps the C library from shrinking its heap by itself
    del blocks
    before = resident()
    token_links.release_memory()
    assert resident() < before - 100_000_000, len(last)
