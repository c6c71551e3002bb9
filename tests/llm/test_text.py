"""Text operators against other implementations, brute force and exact round trips."""

from __future__ import annotations

import os
import random
import textwrap
from array import array

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from lakeintake.llm import byte_bpe, importance, licenses, mixing, pseudonyms, repeated_text, simhash, unigram_counts

SCHEMA = "doc_id long, text string, source string, id string, start int, mix int"


def vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: empty, null, long, repetitive, other scripts, and random mixtures."""
    chosen = random.Random(5)
    parts = ["a", "ab ", "é", "The ", "12", " \n", "中文", "!!", "\t", "  ", "'s", "\x1c", "😀", "ing", "A"]
    mixed = ["".join(chosen.choices(parts, k=chosen.randint(1, 300))) for _ in range(60)]
    fixed = [None, "", " ", "x" * 5000, "ab" * 70 + "c" * 130, "the quick brown fox jumps over the lazy dog " * 9]
    return fixed + fixed + mixed + mixed[:10]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, text, [None, "a", "b", "b"][i % 4], "clash", 1, 2) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_byte_bpe_equals_tiktoken_and_round_trips(spark, docs):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.Codec(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.rank, special_tokens={})
    coded = byte_bpe.with_token_ids(docs, ranks)
    rows = coded.withColumn("back", byte_bpe.decoded(F.col("token_ids"), ranks)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert list(array("I", bytes(row.token_ids))) == other.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_new_letters_split_as_in_tiktoken():
    codec = byte_bpe.Codec(vocabulary("byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.rank, special_tokens={})
    for first in [*range(0x20, 0xD800, 0x40), *range(0xE000, 0x34000, 0x40), *range(0x3D000, 0x3FFFF, 0x40)]:
        text = "".join(f"a{chr(i)}a!{chr(i)}1 " for i in range(first, first + 0x40) if not 0xD800 <= i < 0xE000)
        assert list(array("I", codec.encode(text))) == other.encode_ordinary(text)


def test_unigram_counts_equal_the_tokenizer(docs):
    model = vocabulary("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores = [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size())]
    other = Tokenizer(models.Unigram(scores, 0, True))
    for row in docs.select("text", unigram_counts.piece_count(F.col("text"), model).alias("n")).collect():
        assert row.n == (len(other.encode(pieces.normalize(row.text)).tokens) if row.text else 0)


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while True:
        lower = np.where(linked, ids, ids.max()).min(axis=1)
        if (lower == ids).all():
            return ids
        ids = lower


def test_near_copies_equal_brute_force(docs):
    rows = simhash.near_copies(docs, "doc_id", "text", 3, 3).toPandas().set_index("doc_id").sort_index()
    texts = [row.text for row in docs.orderBy("doc_id").collect()]
    prints = np.array([slow_fingerprint(text) for text in texts], np.uint64)
    assert (rows["fingerprint"].to_numpy().view(np.uint64) == prints).all()
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert (rows["component_id"].to_numpy() == reachable(linked, np.arange(len(prints)))).all()


@pytest.mark.parametrize("max_bits", [2, 3, 4])
def test_fingerprint_links_join_all_within_the_limit(spark, max_bits):
    chosen = random.Random(max_bits)
    prints = {0, -1}
    for _ in range(25):
        at = chosen.getrandbits(64)
        for _ in range(5):
            prints.add(at - (1 << 64) if at >> 63 else at)
            for bit in chosen.sample(range(64), chosen.randint(1, 5)):
                at ^= 1 << bit
    values = np.array(sorted(prints), np.int64)
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), max_bits)
    apart = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    joined = np.eye(len(values), dtype=bool)
    for a, b in links.collect():
        i, j = np.searchsorted(values, (a, b))
        assert apart[i, j] <= max_bits
        joined[i, j] = joined[j, i] = True
    order = np.arange(len(values))
    assert (reachable(joined, order) == reachable(apart <= max_bits, order)).all()


def assert_repeats_equal_brute_force(docs):
    seen: set[bytes] = set()
    rows = {row.doc_id: row for row in repeated_text.without_repeats(docs, "doc_id", "text").collect()}
    for doc in docs.orderBy("doc_id").collect():
        data = (doc.text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        row = rows.pop(doc.doc_id)
        assert bytes(row.kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = np.flatnonzero(np.diff(gone.astype(int), prepend=0) == 1)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), gone.sum(), len(spans))
    assert not rows


def test_repeats_equal_brute_force(docs):
    assert_repeats_equal_brute_force(docs)


def test_bytes_of_repeats_are_not_stored(docs, monkeypatch):
    store, kinds = repeated_text._stored, []

    def noted(rows):
        kinds.extend(kind for _, kind in rows.dtypes)
        return store(rows)

    monkeypatch.setattr(repeated_text, "_stored", noted)
    repeated_text.repeated_spans(docs, "doc_id", "text")
    assert kinds and not {"binary", "string"} & set(kinds)


def test_rows_given_twice_do_not_repeat_themselves(spark):
    chosen = random.Random(3)
    text = "".join(chosen.choices("abcdefgh ", k=400))
    rows = [(1, text), (1, text), (2, text[:150] + "-" + text[150:])]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "id long, text string"), "id", "text")
    assert sorted((row.id, row.n_removed) for row in found.collect()) == [(1, 0), (1, 0), (2, 400)]


def test_segments_around_a_common_line_are_not_sorted_in_one_task(spark, monkeypatch):
    compare, chosen = repeated_text._compare, random.Random(8)

    def bounded(batches):
        def seen():
            for batch in batches:
                assert batch.groupby("key").size().max() <= 20
                yield batch

        return compare(seen())

    monkeypatch.setattr(repeated_text, "COLLECTION", 20)
    monkeypatch.setattr(repeated_text, "_compare", bounded)
    line = "A line of sixty to ninety bytes that stands in many documents here."
    sides = ["".join(chosen.choices("abcdefgh ", k=90)) for _ in range(130)]
    texts = [sides[i] + line + sides[(i * 7 + 3) % 60 + 60 if i % 3 else 129] for i in range(120)]
    assert_repeats_equal_brute_force(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_pseudonyms_keep_format_and_link(spark):
    # Made-up personal data for this test.
    card, phone, mail, host = "4539578763621486", "+1 (377) 555-0271", "ann.lee9@mail.example.com", "10.1.2.3"
    text = f"{mail} paid by {card}, born 1980-02-29, called {phone} from {host}."
    plain = ["1234567890123456 and 999.1.1.1 on 2021-02-31", "", None]
    rows = [(1, text, 0), (2, f"again {card} {mail}", 0)] + [(3 + i, value, 0) for i, value in enumerate(plain)]
    out = pseudonyms.pseudonymized(spark.createDataFrame(rows, "doc_id int, text string, found int"), "text", "key", "n")
    assert out.columns == ["doc_id", "text", "found", "n"]
    got = {row.doc_id: row for row in out.collect()}
    new = got[1].text
    assert got[1].n == 5 and all(value not in new for value in (card, phone, mail, host, "1980-02-29"))
    new_card = new.split("paid by ")[1][:16]
    luhn = spark.range(1).select(pseudonyms.luhn_sum(F.lit(new_card))).head()[0]
    assert luhn % 10 == 0 and got[2].text == f"again {new_card} {new.split(' ')[0]}"
    assert [got[3 + i].text for i in range(3)] == plain


def test_cards_beside_other_numbers_are_replaced(spark):
    # Made-up card numbers for this test.
    run, fours, amex, long = "4539578763621486", "4539 5787 6362 1486", "3782 822463 10005", "6304 0000 0000 0000 000"
    beside = ["{} 12/25", "{} 123", "7 {}", "2024 {}", "{} 1234 5", "{0} {0}", "{}"]
    texts = [(layout, card) for layout in beside for card in (run, fours, amex)] + [("{}", long)]
    docs = spark.createDataFrame([(i, layout.format(card)) for i, (layout, card) in enumerate(texts)], "i int, text string")
    for row in pseudonyms.pseudonymized(docs, "text", "key").collect():
        layout, card = texts[row.i]
        at = layout.index("{")
        new = row.text[at : at + len(card)]
        assert new != card and row.text == layout.format(new), (layout, card, row.text)


def test_usual_phones_and_dates_are_replaced(spark):
    # Made-up phone numbers and days for this test.
    phones = """+44 20 7946 0958, +33 6 12 34 56 78, +34 612 34 56 78, +49 (0)30 1234567, +49 171 1234567, +1 415-555-2671,
        (415) 555-2671, 415-555-2671, 415.555.2671, 06 12 34 56 78, 0612345678, 020 7946 0958, (020) 7946 0958, 07700 900123,
        0171/1234567, 030 12345678, 612 345 678, 612 34 56 78"""
    dates = "1980-02-29, 29.02.1980, 02/29/1980, 29/02/1980, 29-02-1980, 1.2.1980"
    others = ["31.02.1980", "3.14159265", "12/25", "1,234,567.89", "2021", "10 000 000", "version 1.2.19", "1234567890"]
    values = [value.strip() for value in f"{phones}, {dates}".split(",")]
    rows = [(i, f"on {value}, then") for i, value in enumerate(values + others)]
    out = pseudonyms.pseudonymized(spark.createDataFrame(rows, "i int, text string"), "text", "key", "n").collect()
    for row in out:
        if row.i < len(values):
            assert row.n == 1 and values[row.i] not in row.text and row.text[:3] + row.text[-6:] == "on , then", row
            assert len(row.text) - len(rows[row.i][1]) in (0, 2), row
        else:
            assert row.n == 0 and row.text == rows[row.i][1], row


def test_spellings_of_one_number_stay_linked(spark):
    # Made-up card and phone numbers for this test.
    pairs = [
        ("4539578763621486", "4539 5787 6362 1486"),
        ("(415) 555-2671", "415-555-2671"),
        ("+493012345678", "+49 (0)30 12345678"),
        ("+351212345678", "+351 21 234 5678"),
    ]
    docs = spark.createDataFrame([(f"on {a}, or {b}, then",) for a, b in pairs], "text string")
    for (a, b), row in zip(pairs, pseudonyms.pseudonymized(docs, "text", "key").collect()):
        first, second = ("".join(c for c in part if c.isdigit()) for part in row.text.replace("(0)", "").split("or"))
        assert first == second and a not in row.text and b not in row.text, row


def test_addresses_in_other_scripts_are_replaced(spark):
    # Made-up addresses for this test.
    names = ["用户", "иван.петров", "josé", "Ann.Lee", "محمد"]
    texts = [f"{name}@example.com" for name in names] + ["邮箱ann@example.com", "ann@example.com", "иван@пример.рф"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    new = {row.i: row.text for row in pseudonyms.pseudonymized(docs, "text", "key").collect()}
    for i, name in enumerate(names):
        assert new[i].endswith("@example.com") and len(new[i]) == len(texts[i]) and new[i] != texts[i]
        assert [c.isalpha() for c in new[i]] == [c.isalpha() for c in texts[i]], new[i]
    assert new[5] == "邮箱" + new[6] and new[7] != texts[7] and new[7].endswith("@пример.рф")


def test_long_rows_of_groups_and_parts_are_handled(spark):
    # Made-up texts: a host of 5,000 parts, and a valid card number in a long row of groups.
    card, groups = "4539 5787 6362 1486", "1234 5678 9012 3450 " * 5000
    docs = spark.createDataFrame([(0, "x@" + "a." * 5000 + "com"), (1, groups + card), (2, card)], "i int, text string")
    out = {row.i: row.text for row in pseudonyms.pseudonymized(docs, "text", "key").collect()}
    assert len(out[0]) == 10005 and len(out[1]) == len(groups + card) and out[1].endswith(out[2]) and out[2] != card


def test_numbers_are_permuted(spark):
    size = (7, 11)
    rows = spark.range(77).select(pseudonyms.permuted_number(F.col("id"), "key", size)).collect()
    assert sorted(row[0] for row in rows) == list(range(77))


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (1 + i % 7), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(4000)] + [(9999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, "doc_id", "source", "text").select("doc_id", "source", "mix.*").toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, part in mixed.groupby("source", dropna=False):
        assert part["size"].sum() == part["source_size"].iat[0]
        assert abs(part["taken"].sum() - part["target"].iat[0]) < 2
    assert abs(mixed.groupby("source", dropna=False)["target"].first().sum() - mixed["size"].sum()) < 1e-6
    again = mixing.mix(docs.repartition(5), "doc_id", "source", "text").select("doc_id", "mix.taken").toPandas()
    assert (again.set_index("doc_id")["taken"].sort_index() == mixed.set_index("doc_id")["taken"].sort_index()).all()


def test_small_sources_meet_their_targets(spark):
    chosen = random.Random(6)
    rows = [(i, "word " * chosen.randint(1, 400), "a" if i < 30 else "b" if i < 70 else "c", 0, 0) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, plan int, mix int")
    mixed = mixing.mix(docs, "doc_id", "source", "text", most_epochs=30, name="m").select("source", "plan", "m.*").toPandas()
    for _, part in mixed.groupby("source"):
        assert abs(part["taken"].sum() / part["target"].iat[0] - 1) < 0.005
    assert mixing.mixed_documents(docs, "doc_id", "source", "text").columns == docs.columns


def test_mix_draws_noisy_documents_less_often(spark):
    # Made-up texts: every second one has a noise symbol for each letter.
    rows = [(i, "a" if i < 4000 else "b", ("w$o*r#d& " if i % 2 else "wordword ") * 5) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = mixing.mix(docs, "doc_id", "source", "text").where("source = 'a' AND mix.copies > 0").select("doc_id").collect()
    noisy = sum(row.doc_id % 2 for row in taken)
    assert len(taken) > 2000 and noisy < 0.8 * (len(taken) - noisy)
    texts = spark.createDataFrame([("文字" * 500,), ("",), (None,), ("ab$*",)], "text string")
    weights = [row[0] for row in texts.select(mixing.quality_weight(F.col("text"))).collect()]
    assert weights == [1, 0.05, 0.05, 0.5]


def test_resampling_separates_held_out_documents(spark):
    chosen = random.Random(1)
    words = ["river", "stone", "light", "under", "morning", "walks", "quiet", "table"]
    rows = []
    for i in range(600):
        text = chosen.choices(words, k=40)
        rows.append((i, " ".join(text if i % 5 else [word + "$$$" for word in text])))
    docs = spark.createDataFrame(rows + [(600, None)], "doc_id long, text string").withColumn("good", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    kept, weighed = importance.resample(docs, labels, "doc_id", "text")
    held_out = [row for row in weighed.collect() if 300 <= row.doc_id < 600]
    assert sum(row.kept == (row.doc_id % 5 > 0) for row in held_out) >= 0.98 * len(held_out)
    assert kept.count() == weighed.where("kept").count() and kept.columns == docs.columns


def test_whole_licenses_are_found(spark):
    name = "MIT"
    body = next(licenses.Path(licenses.__file__).parent.glob(f"{name}.txt")).read_text()
    texts = [body.upper().replace("<YEAR>", "2020"), body.replace("\n", "\r\n"), body[:-30], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("license", F.lit("?"))
    found = {row.doc_id: row.license for row in licenses.with_license(docs, "text").collect()}
    assert found == {0: name, 1: name, 2: None, 3: None, 4: None}


def test_wrapped_and_long_licenses_are_found(spark):
    bodies = {file.stem: file.read_text() for file in licenses.Path(licenses.__file__).parent.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} < set(bodies)
    notices = ["Copyright (c) 2020 Ann Lee", "Copyright 2020, Ann Lee", "Copyright Ann Lee", "© 2020 Ann Lee", "(c) 2020 Ann Lee"]
    rows = [(name, body) for name, body in bodies.items()]
    for name, body in bodies.items():
        for width in range(50, 100, 7):
            wrapped = "\n\n".join(textwrap.fill(part, width) for part in body.split("\n\n"))
            if "<copyright holders>" in body:
                notice = notices[width % 5] + "\nAll rights reserved."
                rows.append((name, wrapped.replace("Copyright (c) <year> <copyright holders>", notice)))
    docs = spark.createDataFrame(rows, "name string, text string")
    assert [row.text for row in licenses.with_license(docs, "text").where("NOT license <=> name").collect()] == []


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert simhash.near_copies(none, "doc_id", "text", 3, 3).count() == 0
    assert repeated_text.without_repeats(none, "doc_id", "text").count() == 0
    assert mixing.mix(none, "doc_id", "source", "text").count() == 0
    assert importance.resample(none, labels, "doc_id", "text")[1].count() == 0
    assert pseudonyms.pseudonymized(none, "text", "key").count() == 0
