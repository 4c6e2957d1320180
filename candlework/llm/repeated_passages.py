"""Remove passages that an earlier document already has, by sorting the passages of all documents column by column.

A string of 50 bytes that stands in two documents has the same anchors there: short substrings whose hash is the least
nearby. Anchors found in one document only are dropped first. What surrounds the others makes a collection of short
strings, each taken once with the least id that has it. Their suffixes are sorted as for a Burrows-Wheeler transform of
many texts: a symbol of every string is put in front each round, and a stable sort by that symbol updates the order.
Neighbours in the order that agree in their next 50 bytes are the repeated strings.

What surrounds an anchor of very many documents is not sorted in one place: equal surroundings are reduced to the least
id first, and then equal strings of 50 bytes in them, each wherever its own bytes lead.

Together the strings can be several times as long as the texts. They are therefore sorted in rounds, each for a share of the
anchors, and a round's shuffle files are removed before the next begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.bit_filter import hash_places, in_filter, passes, send_filter, send_hash_filter
from candlework.llm.saving import saved
from candlework.llm.texts import hashes_from, random_codes, running_sums, text_blocks, utf8_bytes

MATCH = 50
ANCHOR = 20
#: Bytes before an anchor's start, and from there on, that 50 bytes with it can reach.
BEFORE, AFTER = MATCH - ANCHOR, MATCH
#: Bytes of text hashed at once; their hashes fit a processor's cache.
HASHED = 1 << 15
#: Anchors are counted by the first 40 bits of their hashes, of which the first 10 say where.
COUNTED_BITS, PART_BITS = 40, 10
#: Anchors that a task gathers before it hands them on.
GATHERED = 1_000_000
#: Strings sorted at once; strings of one anchor stay together.
SORTED = 60_000
#: Documents above which the strings of an anchor are compared by their own bytes instead.
CROWD = 50_000
#: Rounds at most, and strings that are worth a round of their own. Anchors stand 16 bytes apart on average and the strings
#: around them take 65 bytes each in a shuffle, so of four rounds none moves much more than the texts' own size.
ROUNDS, ROUND_STRINGS = 4, 1_000_000


def _slid(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """For each place the least or greatest of the `width` values from there on."""
    out, reach = np.append(values, np.full(width - 1, fill, values.dtype)), 1
    while reach < width:
        step = min(reach, width - reach)
        out = pick(out[:-step], out[step:])
        reach += step
    return out


def anchors(flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors: in every 50 bytes of a text, the substring of 20 with the least hash.

    For each its place, its hash, and the first and the last place where 50 bytes begin whose anchor it is.
    """
    n = len(flat) - ANCHOR + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return none, none.astype(np.uint64), none, none
    hashes = hashes_from(running_sums(flat, random_codes(256, 8)), slice(0, n), slice(ANCHOR, n + ANCHOR)) | np.uint64(1)
    least = _slid(hashes, BEFORE + 1, np.minimum, 2**64 - 1)
    last_bytes = (at[1:, None] - np.arange(1, MATCH)).ravel()
    least[last_bytes[(last_bytes >= 0) & (last_bytes < n)]] = 0  # no 50 bytes of one text begin here
    reached = _slid(least[::-1], BEFORE + 1, np.maximum, 0)[::-1]
    places = np.flatnonzero(hashes == reached)
    found, ends = hashes[places], np.searchsorted(at, places, side="right")
    # Places with the same least hash follow each other, in the order of the anchors.
    changes = least[1:] != least[:-1]
    first = np.flatnonzero(np.append(True, changes) & (least > 0))
    last = np.flatnonzero(np.append(changes, True) & (least > 0))
    run = np.cumsum(np.append(True, (found[1:] != found[:-1]) | (ends[1:] != ends[:-1]))[: len(found)]) - 1
    return places, found, np.maximum(first[run], places - BEFORE), np.minimum(last[run], places)


def shared_anchors(docs: DataFrame) -> DataFrame:
    """(anchor, n): the first 40 bits of the hashes of anchors that stand in several of the texts, and in how many."""
    low = COUNTED_BITS - PART_BITS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for block in text_blocks(batch["text"], HASHED):
                flat, at = utf8_bytes(block)
                places, hashes, _, _ = anchors(flat, at)
                owner = np.searchsorted(at, places, side="right").astype(np.uint64)
                once = np.unique(hashes ^ owner * np.uint64(0xC2B2AE3D27D4EB4F), return_index=True)[1]
                held.append(hashes[once] >> np.uint64(64 - COUNTED_BITS))
                if sum(map(len, held)) > GATHERED:
                    yield parts(held)
                    held = []
        if held:
            yield parts(held)

    def parts(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        part, at = np.unique(keys >> np.uint64(low), return_index=True)
        cuts = list(zip(at.tolist(), np.append(at, len(keys))[1:].tolist(), strict=True))
        keys, times = (keys & np.uint64((1 << low) - 1)).astype(np.uint32), times.astype(np.uint32)
        return pa.record_batch({"part": part.astype(np.int32), "keys": [keys[a:b].tobytes() for a, b in cuts], "times": [times[a:b].tobytes() for a, b in cuts]})

    def count(rows: pa.Table) -> pa.Table:
        keys, which = np.unique(np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint32), return_inverse=True)
        n = np.bincount(which, np.frombuffer(b"".join(rows["times"].to_pylist()), np.uint32)).astype(np.int64)
        whole = (np.uint64(rows["part"][0].as_py() << low) | keys[n > 1]) << np.uint64(64 - COUNTED_BITS)
        return pa.table({"anchor": whole.view(np.int64), "n": n[n > 1]})

    return docs.select("text").mapInArrow(gather, "part int, keys binary, times binary").groupBy("part").applyInArrow(count, "anchor long, n long")


STRINGS = "anchor long, begin int, left int, around binary"


def anchored_strings(text: Column, shared: Broadcast, but: Broadcast | None = None, share: int = 0, shares: int = 1) -> Column:
    """For each anchor that passes the filter its hash, and all bytes of the text whose 50 bytes have this anchor: where they begin, how many stand before the anchor, and the bytes.

    Anchors that also pass the second filter are left out, and so are those of other shares, if there are several.
    """

    def cut(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("anchor", pa.int64()), ("begin", pa.int32()), ("left", pa.int32()), ("around", pa.binary())])
        parts = [pa.array([], pa.list_(kind))]
        for block in text_blocks(texts, HASHED):
            flat, at = utf8_bytes(block)
            places, hashes, first, last = anchors(flat, at)
            if shares > 1:  # the first bits say where anchors stand in the filter, and the last one is always set
                own = (hashes >> np.uint64(1)) % np.uint64(shares) == share
                places, hashes, first, last = places[own], hashes[own], first[own], last[own]
            known = in_filter(hash_places(hashes, shared), shared)
            if but:
                known &= ~in_filter(hash_places(hashes, but), but)
            places, hashes, first, last = places[known], hashes[known], first[known], last[known]
            owner = np.searchsorted(at, places, side="right") - 1
            raw = flat.tobytes()
            around = [raw[a:b] for a, b in zip(first.tolist(), (last + MATCH).tolist(), strict=True)]
            columns = [pa.array(hashes.view(np.int64)), pa.array((first - at[owner]).astype(np.int32)), pa.array((places - first).astype(np.int32)), pa.array(around, pa.binary())]
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(block)))]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(kind))))
        return pa.concat_arrays(parts)

    return F.arrow_udf(cut, f"array<struct<{STRINGS}>>")(text)


def _forms(rows: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct strings of the rows, which of them each row has, and a row of each. Strings are equal if their anchors stand at the same place, too."""
    around = rows["around"].combine_chunks().dictionary_encode()
    keys, example, form = np.unique(around.indices.to_numpy().astype(np.int64) * (BEFORE + 1) + rows["left"].to_numpy(), return_index=True, return_inverse=True)
    return around.dictionary.take(pa.array(keys // (BEFORE + 1))), form, example


def _earlier_windows(strings: pa.Array, left: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each place before an anchor and each string, whether the 50 bytes from there on are in a string that is found first in an earlier document."""
    at = np.frombuffer(strings.buffers()[1], np.int32, len(strings) + 1, 4 * strings.offset).astype(np.int64)
    data = np.frombuffer(strings.buffers()[2], np.uint8)
    begin, stop = BEFORE - left, BEFORE - left + np.diff(at)
    columns = np.zeros((BEFORE + AFTER, len(strings)), np.uint8)
    for c, column in enumerate(columns):
        inside = np.flatnonzero((begin <= c) & (c < stop))
        column[inside] = data[at[inside] + c - begin[inside]]
    order = np.arange(len(strings))
    for c in range(BEFORE + AFTER - 1, BEFORE + 1, -2):  # no 50 bytes begin here: two symbols a round
        order = order[np.argsort((columns[c - 1].astype(np.uint16) << 8 | columns[c])[order], kind="stable")]
    windows = np.ascontiguousarray(columns.T)
    repeated = np.zeros((BEFORE + 1, len(strings)), bool)
    for c in range(BEFORE + 1, -1, -1):
        order = order[np.argsort(columns[c][order], kind="stable")]
        whole = order[(begin[order] <= c) & (c + MATCH <= stop[order])]
        if c > BEFORE or not len(whole):
            continue
        window = windows[whole, c : c + MATCH]
        new = np.append(True, (window[1:] != window[:-1]).any(1))
        group = np.cumsum(new) - 1
        earlier = np.minimum.reduceat(first[whole], np.flatnonzero(new))[group] < first[whole]
        repeated[c, whole[earlier]] = True
    return repeated


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """(id, start, end) of the bytes around each anchor that a document with a smaller id has too.

    Only distinct strings are sorted, and of these only such whose anchor has several: a string that an earlier document
    has goes as a whole.
    """
    ids, begins, left = rows["id"].to_numpy(), rows["begin"].to_numpy().astype(np.int64), rows["left"].to_numpy().astype(np.int64)
    strings, form, example = _forms(rows)
    first = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(first, form, ids)
    _, anchor, several = np.unique(rows["anchor"].to_numpy()[example], return_inverse=True, return_counts=True)
    sorted_forms = np.flatnonzero(several[anchor] > 1)
    repeated = _earlier_windows(strings.take(pa.array(sorted_forms)), left[example[sorted_forms]], first[sorted_forms])
    number = np.full(len(strings), -1)
    number[sorted_forms] = np.arange(len(sorted_forms))

    sizes = pc.binary_length(strings).to_numpy()[form]
    copies = np.flatnonzero(first[form] < ids)
    own = np.flatnonzero((first[form] == ids) & (number[form] >= 0))
    c, which = np.nonzero(repeated[:, number[form[own]]])
    row = np.concatenate([copies, own[which]])
    start = np.concatenate([begins[copies], (begins + left)[own[which]] - BEFORE + c])
    reach = np.concatenate([(begins + sizes)[copies], start[len(copies) :] + MATCH])
    order = np.lexsort((start, ids[row]))
    start, reach, owner = start[order], reach[order], ids[row][order]
    begin = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (start[1:] > reach[:-1]))[: len(start)])
    end = np.maximum.reduceat(reach, begin) if len(begin) else reach
    return pa.record_batch({"id": pa.array(owner[begin], pa.int64()), "start": pa.array(start[begin], pa.int64()), "end": pa.array(end, pa.int64())})


def crowded_spans(strings: DataFrame) -> DataFrame:
    """(id, start, end) as in repeated_spans, for strings (id, anchor, begin, left, around) of anchors in any number of documents."""
    forms = strings.groupBy("around").agg(F.min("id").alias("first"))
    forms = saved(forms.withColumn("form", F.monotonically_increasing_id()))
    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("around") - MATCH)).alias("offset")
    windows = forms.select("form", "first", "around", offsets).select("form", "first", "offset", F.substring("around", F.col("offset") + 1, F.lit(MATCH)).alias("window"))
    earliest = windows.groupBy("window").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    later = windows.join(earliest.select("window", "earliest"), "window").where("earliest < first")
    offsets_of = later.groupBy("form").agg(F.collect_set("offset").alias("offsets"))
    known = forms.join(offsets_of, "form", "left").drop("form")
    whole = F.array(F.struct(F.lit(0).alias("from"), F.octet_length("around").alias("to")))
    parts = F.transform("offsets", lambda o: F.struct(o.alias("from"), (o + MATCH).alias("to")))
    spans = F.explode(F.when(F.col("first") < F.col("id"), whole).otherwise(parts)).alias("span")
    found = strings.join(known, "around").select("id", "begin", spans)
    return found.select("id", (F.col("begin") + F.col("span.from")).cast("long").alias("start"), (F.col("begin") + F.col("span.to")).cast("long").alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, start, end) in bytes of what documents (id, text) share with documents of smaller ids; spans may overlap."""
    found = saved(shared_anchors(docs))
    shared = send_hash_filter(found.select("anchor"))
    crowds = found.where(F.col("n") > CROWD).select("anchor")
    crowd = crowded = None
    if not crowds.isEmpty():
        crowd = send_hash_filter(crowds)
        crowded = crowded_spans(saved(docs.select("id", F.inline(anchored_strings(F.col("text"), crowd)))))
    rounds = min(ROUNDS, 1 + (found.agg(F.sum("n")).first()[0] or 0) // ROUND_STRINGS)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > SORTED:
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield _repeats(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield _repeats(pa.Table.from_batches(held))

    def spans(share: int) -> DataFrame:
        strings = docs.select("id", F.inline(anchored_strings(F.col("text"), shared, crowd, share, rounds)))
        return strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "id long, start long, end long")

    parts = [saved(spans(share)) for share in range(rounds)]
    return reduce(DataFrame.unionByName, [*parts, crowded] if crowded else parts)


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of docs (id, text) with what is left of its bytes, how many there were, and the number of runs removed.

    A byte goes if it is in any 50 bytes that also start in a document with a smaller id. Null texts are empty. ids are
    distinct integers.
    """
    spans = saved(repeated_spans(docs).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts, spans, strict=True):
            whole = (t.as_py() or "").encode()
            left, runs = _cut(whole, [(s["start"], s["end"]) for s in found.as_py() or ()])
            out.append({"n_bytes": len(whole), "n_removed": len(whole) - len(left), "n_spans": runs, "kept_sha256": hashlib.sha256(left).hexdigest(), "kept": left})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    result = F.arrow_udf(cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")("text", "spans")
    touched = passes(F.col("id"), send_filter(spans.select("id")))
    near = docs.where(touched).join(spans, "id", "left")
    rest = docs.where(~touched).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return near.unionByName(rest).select("id", result.alias("found")).select("id", "found.*")
