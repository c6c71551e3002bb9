"""Removes passages that occur earlier in the corpus, byte for byte, by sorting suffixes.

Sorting the suffixes of a whole corpus takes one machine. Here a sampled key says which windows can be
equal: the smallest hash among the short strings inside a window. Windows side by side mostly share their
key and form one segment. Only its key, digest and place leave the document, which is enough to find whole
copies; the bytes follow where different segments have one key. These meet in one task, and sorting their
suffixes shows which windows really are equal. Where too many segments
have one key, as around a common line, their windows are compared by digest instead, on all machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lakeintake.llm.hashing import Slices
from lakeintake.llm.suffixes import sorted_suffixes
from lakeintake.session import run_folder

WINDOW, SAMPLED = 100, 32
STRINGS = WINDOW - SAMPLED + 1
LONGEST_RUN = STRINGS  # windows in a segment; only texts that repeat at once have longer runs
COLUMN = 4  # bytes that sorting takes at once; windows are a multiple
COLLECTION = 2000  # segments whose suffixes are sorted together, if their keys allow


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    return values


def window_keys(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Key of the window at each position, and keys under which a window may recur right behind itself."""
    if len(text) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed = Slices(np.frombuffer(text, np.uint8))
    hashes = hashed.hashes(slice(None, -SAMPLED), slice(SAMPLED, None)).view(np.int64)
    keys = _smallest_ahead(hashes, STRINGS)
    return keys, np.unique(keys[1:][hashes[: len(keys) - 1] == keys[1:]])


def segments(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run with one key; long runs are cut."""
    starts = np.concatenate((np.zeros(len(keys[:1]), np.int64), np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    counts = np.diff(starts, append=len(keys))
    if counts.max(initial=0) > LONGEST_RUN:
        parts = -(-counts // LONGEST_RUN)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + LONGEST_RUN * part
        counts = np.diff(starts, append=len(keys))
    return starts, counts


def _text(value: object) -> bytes:
    return (value or "").encode("utf-8")


def _document_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, digest and place of every segment; ``repeats`` marks those that may hold a window twice."""
    for batch in batches:
        keys, digests, starts, ends, repeats = ([np.zeros(0, kind)] for kind in (np.int64, np.uint64, np.int32, np.int32, bool))
        for value in batch["text"]:
            text = _text(value.as_py())
            found, again = window_keys(text)
            first, count = segments(found)
            end = first + count + (WINDOW - 1)
            digest = [xxh3_64_intdigest(text[i:j]) for i, j in zip(first.tolist(), end.tolist())]
            keys.append(found[first])
            digests.append(np.array(digest, np.uint64))
            starts.append(first.astype(np.int32))
            ends.append(end.astype(np.int32))
            repeats.append(np.isin(keys[-1], again) if len(again) else np.zeros(len(first), bool))
        ids = batch["id"].take(pa.array(np.repeat(np.arange(len(batch)), list(map(len, keys[1:])))))
        columns = [np.concatenate(x) for x in (keys, digests, starts, ends, repeats)]
        columns[1] = columns[1].view(np.int64)
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "key", "digest", "start", "end", "repeats"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        batch = batch.filter(batch["wanted"].is_valid())
        wanted = batch["wanted"].flatten()
        key, digest, start, end, n = (wanted.field(name) for name in ("key", "digest", "start", "end", "n"))
        counts = batch["wanted"].value_lengths().to_numpy()
        places = zip(start.to_pylist(), end.to_pylist())
        cut = [text[i:j] for text, count in zip(map(_text, batch["text"].to_pylist()), counts) for i, j in islice(places, count)]
        ids = batch["id"].take(pa.array(np.repeat(np.arange(len(batch)), counts)))
        columns = [key, ids, start.cast(pa.int64()), pa.array(cut, pa.binary()), n]
        digests = np.array([xxh3_64_intdigest(segment) for segment in cut], np.uint64).view(np.int64)
        same = pa.array(digests == digest.to_numpy())  # not so in another text with the same id
        yield pa.RecordBatch.from_arrays(columns, ["key", "id", "start", "segment", "n"]).filter(same)


def _later_windows(collection: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that also start earlier in the collection."""
    lengths = collection["segment"].str.len().to_numpy()
    begins = np.cumsum(lengths) - lengths
    data = b"".join(collection["segment"])
    columns = np.ndarray(len(data) - COLUMN + 1, np.uint32, data, strides=1)  # the COLUMN bytes from every place on
    # Each segment gives one string of columns for every place in a column where a window can start.
    shifts = np.arange(COLUMN)
    counts = ((lengths[:, None] - shifts) // COLUMN).ravel()
    ends = np.cumsum(counts)
    places = np.repeat((begins[:, None] + shifts).ravel() - COLUMN * (ends - counts), counts) + COLUMN * np.arange(ends[-1])
    suffixes, prefixes = sorted_suffixes(columns[places], ends)
    string = np.searchsorted(ends, suffixes, side="right").clip(max=len(ends) - 1)
    whole = suffixes + WINDOW // COLUMN <= ends[string]
    group = np.cumsum(prefixes < WINDOW // COLUMN)[whole]
    segment, place = string[whole] // COLUMN, places[suffixes[whole]]
    ids, starts = collection["id"].to_numpy()[segment], collection["start"].to_numpy()[segment] + place - begins[segment]
    order = np.lexsort((starts, ids, group))
    group, ids, starts = group[order], ids[order], starts[order]
    opens = np.ones(len(order), bool)
    opens[1:] = group[1:] != group[:-1]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    later = (ids != ids[first]) | (starts != starts[first])
    ids, starts = ids[later], starts[later]
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    opens = np.ones(len(ids), bool)
    opens[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)
    closes = np.append(opens[1:], True)[: len(ids)]
    return pd.DataFrame({"id": ids[opens], "start": starts[opens], "end": starts[closes] + WINDOW})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorts collections of segments; the rows come ordered by key and a key is never split."""
    waiting = pd.DataFrame()
    for batch in batches:
        waiting = pd.concat((waiting, batch)) if len(waiting) else batch
        while len(waiting) > COLLECTION:
            keys = waiting["key"].to_numpy()
            borders = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if not len(borders):
                break
            cut = borders[min(np.searchsorted(borders, COLLECTION), len(borders) - 1)]
            yield _later_windows(waiting.iloc[:cut])
            waiting = waiting.iloc[cut:]
    if len(waiting):
        yield _later_windows(waiting)


def _window_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest and place of every window of the segments."""
    for batch in batches:
        for begin in range(0, len(batch), COLLECTION):
            part = batch.iloc[begin : begin + COLLECTION]
            rows = [
                (xxh3_128_digest(segment[at : at + WINDOW]), id, start + at)
                for id, start, segment in zip(part["id"], part["start"], part["segment"])
                for at in range(len(segment) - WINDOW + 1)
            ]
            yield pd.DataFrame(rows, columns=["digest", "id", "start"])


def _later_by_digest(segments: DataFrame) -> DataFrame:
    """Windows that also start earlier in the segments, whose number has no bound."""
    windows = segments.select("id", "start", "segment").mapInPandas(_window_digests, "digest binary, id long, start long")
    place = F.struct("id", "start")
    firsts = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts, "digest").where(place != F.col("first"))
    return later.select("id", "start", (F.col("start") + WINDOW).alias("end"))


def _stored(rows: DataFrame) -> DataFrame:
    """Writes rows to the shared folder, as several steps read them."""
    folder = run_folder(rows.sparkSession, "repeats")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def repeated_spans(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id``, ``start`` and ``end`` of passages whose 100-byte strings all start earlier too; they may overlap.

    Earlier means in a row with a smaller id, or before in the same text. Equal segments are sorted once, for
    the first of them; all others are repeated from end to end.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    columns = "id long, key long, digest long, start int, end int, repeats boolean"
    same_key = Window.partitionBy("key").orderBy("digest", "id", "start")
    equal = Window.partitionBy("key", "digest").orderBy("id", "start")
    found = texts.where("id IS NOT NULL").mapInArrow(_document_segments, columns)
    found = found.select("*", F.lag("key").over(same_key).alias("before"), F.lead("key").over(same_key).alias("behind"))
    found = found.select("*", F.rank().over(equal).alias("rank"), F.row_number().over(equal).alias("number"))
    found = found.where("(before IS NOT NULL OR behind IS NOT NULL OR repeats) AND (rank > 1 OR number = 1)")
    found = _stored(found.select("key", "digest", "id", "start", "end", "repeats", (F.col("rank") > 1).alias("is_copy")))

    copies = found.where("is_copy").select("id", F.col("start").cast("long"), F.col("end").cast("long"))
    firsts = found.where("NOT is_copy")
    several = found.groupBy("key").agg(F.count_if(~F.col("is_copy")).alias("n"), F.max("repeats").alias("repeats"))
    unsure = firsts.drop("repeats").join(several.where("n > 1 OR repeats").select("key", "n"), "key")
    unsure = unsure.groupBy("id").agg(F.collect_list(F.struct("key", "digest", "start", "end", "n")).alias("wanted"))
    # A left join, like the one that removes the spans: both then read the texts from one shuffle.
    unsure = texts.join(unsure, "id", "left").mapInArrow(
        _cut_segments, "key long, id long, start long, segment binary, n long"
    )
    few = unsure.where(F.col("n") <= COLLECTION).drop("n")
    later = few.repartition("key").sortWithinPartitions("key").mapInPandas(_compare, "id long, start long, end long")
    return copies.union(later).union(_later_by_digest(unsure.where(F.col("n") > COLLECTION)))


def without_repeats(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    Null texts count as empty. What is repeated is judged on the input, not on what is left of it. Ids must be
    unique and not null.
    """
    spans = repeated_spans(docs, id, text).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(spans, "id", "left")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch["text"], batch["spans"]):
                data, at, kept, removed = _text(value), 0, [], []
                for span in sorted((x["start"], x["end"]) for x in (spans if spans is not None else ())):
                    if removed and span[0] <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], span[1])
                    else:
                        removed.append(list(span))
                for start, end in removed:
                    kept.append(data[at:start])
                    at = end
                left = b"".join((*kept, data[at:]))
                rows.append((left, len(data), len(data) - len(left), len(removed)))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"]).assign(id=batch["id"].to_numpy())

    columns = "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return texts.mapInPandas(cut, columns).withColumnRenamed("id", id)
