"""Near-duplicate documents by min-max hashing of their five-word shingles.

Each permutation of the shingles gives two signature values, the least and the greatest, so half the hash evaluations
do. Two permutations make a band; documents that agree in a band are candidates, and every link is confirmed on the full
shingle sets. In a large group of one band each member is first compared with the most typical one only, which joins
most of them. A document with too many shingles that no other candidate has can't be similar to any and leaves the group.
What then stays apart is told by how it differs from its group's typical member: two documents of which one is not
similar to that member can only be similar if they differ from it in some of the same shingles, and in the more, the
further they are from it. So only those with one of their rarest common differences are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.bit_filter import in_filter, place, send_filter
from candlework.llm.saving import saved
from candlework.llm.texts import BLANKS, LOWER, random_codes, span_hashes, text_blocks, utf8_bytes, word_spans

SHINGLE = 5
#: Least similarity in per cent: shared shingles of all shingles.
SIMILAR = 75
#: Bands of two permutations, that is four values. At the least similarity a pair shares none once in four million times.
BANDS = 40
#: Bytes of a shingle's hash in the sets that confirm links.
HASH_BYTES = 5
#: Groups of up to so many have every pair compared at once.
PAIRED = 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text of a block and the text each is of, in text order.

    Words are separated by ASCII white space, with A-Z in lower case. A text with fewer than five words has all of them
    as its one shingle.
    """
    flat, at = utf8_bytes(texts)
    starts, ends, owner = word_spans(flat, at, ~BLANKS)
    words = span_hashes(LOWER[flat], starts, ends, random_codes(256, 6))
    sizes = np.bincount(owner, minlength=len(texts))
    nth = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begins = np.flatnonzero((nth + SHINGLE <= sizes[owner]) | (nth == 0))
    shingles = np.zeros(len(begins), np.uint64)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    for i in range(SHINGLE):
        within = nth[begins] + i < sizes[owner[begins]]
        shingles = shingles * np.uint64(0x9FB21C651E98DF25) + np.where(within, padded[begins + i], np.uint64(i + 1))
    shingles ^= shingles >> np.uint64(32)
    shingles *= np.uint64(0xD6E8FEB86659FD93)
    shingles ^= shingles >> np.uint64(32)
    owner = owner[begins]
    distinct = np.sort(np.unique(shingles ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F), return_index=True)[1])
    return shingles[distinct], owner[distinct]


def _signatures(texts: pa.Array) -> pa.Array:
    """For each text the size of its set, a 128-bit digest of the set, and its bands; without words there are no bands."""
    shingles, owner = shingle_sets(texts)
    n = np.bincount(owner, minlength=len(texts))
    full = np.flatnonzero(n)
    first = (np.cumsum(n) - n)[full]
    digests, bands = np.zeros((2, len(texts)), np.uint64), np.zeros((len(full), BANDS), np.uint64)
    if len(full):
        digests[0, full] = np.add.reduceat(shingles * np.uint64(0xFF51AFD7ED558CCD) ^ shingles >> np.uint64(31), first)
        digests[1, full] = np.add.reduceat((shingles ^ np.uint64(0x5851F42D4C957F2D)) * (shingles | np.uint64(1)), first)
        small = (shingles >> np.uint64(32)).astype(np.uint32)
        numbers = random_codes(4 * BANDS, 7)
        flips, factors = (numbers[: 2 * BANDS] >> np.uint64(32)).astype(np.uint32), numbers[2 * BANDS :].astype(np.uint32)
        for i in range(2 * BANDS):
            mixed = (small ^ flips[i]) * factors[i]
            for ends in (np.minimum, np.maximum):
                bands[:, i // 2] = (bands[:, i // 2] ^ ends.reduceat(mixed, first)) * np.uint64(0x9FB21C651E98DF25) + np.uint64(i + 1)
                bands[:, i // 2] ^= bands[:, i // 2] >> np.uint64(29)
    offsets = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *(pa.array(d.view(np.int64)) for d in digests), lists], ["n_shingles", "one", "two", "bands"])


def _packed_sets(texts: pa.Array) -> list[bytes]:
    shingles, owner = shingle_sets(texts)
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    short = np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    return [short[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]


def _by_block(column: Column, kind: str, work) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([work(block) for block in text_blocks(texts)] or [work(texts)])

    return F.arrow_udf(run, kind)(column)


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(np.uint64).ravel()


def _similar(one: Column, two: Column) -> Column:
    """Whether two packed sets share enough."""

    def compare(ones: pa.Array, twos: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(ones, twos, strict=True):
            a, b = _unpacked(a.as_py()), _unpacked(b.as_py())
            shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b]))) if 100 * min(len(a), len(b)) >= SIMILAR * max(len(a), len(b)) else 0
            out.append(100 * shared >= SIMILAR * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")(one, two)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Each round every node joins the first of itself and its neighbours, and links within what has joined fall away. If
    that neighbour joined another in the same round, the link between them stays for the next. The order is that of the
    ids, which joins a star at once, in turn with a random one, which shortens any chain by a share of its length.
    """
    found, rounds = None, 0
    while found is None or not links.isEmpty():
        ends = [F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x in ("a", "b") for y in ("a", "b")]
        order = F.xxhash64("near", F.lit(rounds)) if rounds % 2 else F.col("near")
        first = saved(links.select(F.inline(F.array(*ends))).groupBy("node").agg(F.min_by("near", order).alias("component")))
        found = first if found is None else _moved(found, first)
        links = saved(_renamed(links, first).where("a != b").distinct())
        rounds += 1
    names = found.groupBy("component").agg(F.min("node").alias("least"))
    return saved(found.join(names, "component").select("node", F.col("least").alias("component")))


def _moved(found: DataFrame, steps: DataFrame) -> DataFrame:
    """Components (…, component) after the steps (node, component) that some of them take."""
    steps = steps.select(F.col("node").alias("component"), F.col("component").alias("next"))
    return found.join(steps, "component", "left").select(*(c for c in found.columns if c != "component"), F.coalesce("next", "component").alias("component"))


def _renamed(links: DataFrame, steps: DataFrame) -> DataFrame:
    for end in "a", "b":
        other = "b" if end == "a" else "a"
        links = links.join(steps.withColumnRenamed("node", end), end).select(other, F.col("component").alias(end))
    return links.select("a", "b")


def _candidate_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the documents in wanted."""
    sent = send_filter(wanted)

    def pack(texts: pa.Array, places: pa.Array) -> pa.Array:
        near = in_filter(places, sent)
        texts, parts = texts.filter(pa.array(near)), []
        for block in text_blocks(texts):
            parts += _packed_sets(block)
        found = iter(parts)
        return pa.array([next(found) if n else None for n in near], pa.binary())

    packed = docs.select("id", F.arrow_udf(pack, "binary")("text", place(F.col("id"))).alias("shingles"))
    return saved(packed.where("shingles is not null").join(wanted, "id", "left_semi"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of docs (id, text) with the size of its shingle set and the least id reachable over links.

    Documents link if they share at least 75 % of their shingles. Null texts and texts without words link with nothing.
    ids are distinct integers.
    """
    signed = saved(docs.select("id", _by_block(F.col("text"), "n_shingles long, one long, two long, bands array<long>", _signatures).alias("s")).select("id", "s.*"))
    classes = signed.where("n_shingles > 0").groupBy("one", "two").agg(F.min("id").alias("same"))
    members = saved(signed.select("id", "n_shingles", "one", "two").join(classes, ["one", "two"], "left").select("id", "n_shingles", F.coalesce("same", "id").alias("same")))
    firsts = signed.join(members.where("id = same and n_shingles > 0").select("id"), "id", "left_semi")
    banded = firsts.select("id", "n_shingles", F.posexplode("bands")).select("id", "n_shingles", F.xxhash64("pos", "col").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    groups = saved(banded.join(crowded, "band"))
    sets = _candidate_sets(docs, groups.select("id").distinct())
    few = groups.where(F.col("n") <= PAIRED).groupBy("band").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    pairs = few.select("ids", F.posexplode("ids").alias("at", "a")).select("a", F.explode(F.slice("ids", F.col("at") + 2, PAIRED)).alias("b"))
    many = _linkable(groups.where(F.col("n") > PAIRED).select("id", "band", "n_shingles"), sets)
    typical = many.groupBy("band").agg(F.min(F.struct(F.col("unshared") / F.col("n_shingles"), "id")).alias("typical"))
    stars = many.join(typical, "band").select(F.least("id", "typical.id").alias("a"), F.greatest("id", "typical.id").alias("b"))
    components = connected_components(_confirmed(pairs.union(stars).where("a != b").distinct(), sets))
    joined = _told(many, components.withColumnRenamed("node", "id")).withColumn("component", F.coalesce("component", "id"))
    apart = _still_apart(_linkable(_still_apart(joined), sets))
    steps = connected_components(_links_across(apart, sets))
    known = components.join(steps.select("node"), "node", "full").withColumn("component", F.coalesce("component", "node"))
    found = members.select("id", "n_shingles", F.col("same").alias("component"))
    return _moved(found, saved(_moved(known, steps)))


def _told(groups: DataFrame, facts: DataFrame) -> DataFrame:
    """Members of groups (id, band, …) with what facts (id, …) has on them, looked up once for each document."""
    same = [F.min(c).alias(c) for c in groups.columns if c not in ("id", "band")]
    docs = groups.groupBy("id").agg(F.collect_list("band").alias("bands"), *same)
    return docs.join(facts, "id", "left").withColumn("band", F.explode("bands")).drop("bands")


def _linkable(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of the groups that share enough shingles with others to be similar to the group's smallest, with the number they don't share."""

    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array([_unpacked(p.as_py()).view(np.int64) for p in packed], pa.list_(pa.int64()))

    shingles = sets.join(groups.select("id").distinct(), "id", "left_semi").select("id", F.explode(F.arrow_udf(unpack, "array<long>")("shingles")).alias("shingle"))
    once = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    unshared = once.groupBy("id").agg(F.count("*").alias("unshared"))
    least = groups.groupBy("band").agg(F.min("n_shingles").alias("least"))
    counted = _told(groups.drop("unshared"), unshared).fillna(0, "unshared").join(least, "band")
    enough = (100 + SIMILAR) * (F.col("n_shingles") - F.col("unshared")) >= SIMILAR * (F.col("n_shingles") + F.col("least"))
    return saved(counted.where(enough).drop("least"))


def _differences(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of the groups by family, that is, by the largest component of a group, with how they differ from its typical member.

    (family, id, component, near, cost, differing): near tells whether the family's component has the document or is
    similar to it through the typical member. Two documents are similar if and only if they have at least
    (cost + cost) / 2 / (100 + SIMILAR) of the differing shingles in common.
    """

    def differ(ones: pa.Array, twos: pa.Array) -> pa.Array:
        found = [np.setxor1d(_unpacked(a.as_py()), _unpacked(b.as_py())).view(np.int64) for a, b in zip(ones, twos, strict=True)]
        return pa.array(found, pa.list_(pa.int64()))

    family = groups.groupBy("band").agg(F.mode("component", True).alias("family"))
    facts = [F.min(c).alias(c) for c in ("component", "n_shingles", "unshared")]
    members = saved(groups.join(family, "band").groupBy("family", "id").agg(*facts))
    first = F.min(F.struct(F.col("unshared") / F.col("n_shingles"), "id", "n_shingles")).alias("typical")
    typical = members.where("component = family").groupBy("family").agg(first).select("family", F.col("typical.id").alias("with"), F.col("typical.n_shingles").alias("most"))
    ours, theirs = sets.withColumnRenamed("shingles", "one"), sets.select(F.col("id").alias("with"), F.col("shingles").alias("two"))
    met = members.join(typical.join(theirs, "with"), "family").where(F.col("id") != F.col("with")).join(ours, "id")
    told = met.withColumn("differing", F.arrow_udf(differ, "array<long>")("one", "two"))
    cost = (100 + SIMILAR) * F.size("differing") - (100 - SIMILAR) * F.col("n_shingles")
    near = (F.col("component") == F.col("family")) | (cost <= (100 - SIMILAR) * F.col("most"))
    return saved(told.select("family", "id", "component", near.alias("near"), cost.alias("cost"), "differing"))


def _marked(docs: DataFrame, others: DataFrame) -> DataFrame:
    """The docs that differ enough like some of the others, with the rarest of those differences as marks.

    A similar pair has a mark in common. Both tables are as _differences gives them.
    """
    once = int(docs is others)
    ours, theirs = (
        d.select("family", F.explode("differing").alias("shingle")).groupBy("family", "shingle").agg(F.count("*").alias(n)).where(F.col(n) > once)
        for d, n in ((docs, "ours"), (others, "theirs"))
    )
    spread = ours.join(theirs, ["family", "shingle"]).select("family", "shingle", (F.col("ours") + F.col("theirs")).alias("n"))
    shared = docs.select("family", "id", "component", "cost", F.explode("differing").alias("shingle")).join(spread, ["family", "shingle"])
    shared = shared.groupBy("family", "id", "component", "cost").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    least = others.groupBy("family").agg(F.min("cost").alias("least"))
    needed = F.ceil((F.col("cost") + F.col("least")) / (2 * (100 + SIMILAR))).cast("int")
    able = shared.join(least, "family").withColumn("needed", needed).where(F.size("shared") >= F.col("needed"))
    spare = F.greatest(F.size("shared") - F.col("needed") + 1, F.lit(0))
    return able.select("family", "id", "component", F.slice("shared", 1, spare)["shingle"].alias("marks"))


def _meeting(ones: DataFrame, twos: DataFrame) -> DataFrame:
    """Pairs (a, b) of two components (from, to) that may be similar, one from each table."""
    left = _marked(ones, twos).select("family", F.explode("marks").alias("mark"), F.col("id").alias("a"), F.col("component").alias("from"))
    right = _marked(twos, ones).select("family", F.explode("marks").alias("mark"), F.col("id").alias("b"), F.col("component").alias("to"))
    new = F.expr("from != to and a < b" if ones is twos else "from != to")
    return left.join(right, ["family", "mark"]).where(new).select("a", "b", "from", "to")


def _links_across(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between components of the groups' members; every two that hold similar members of one group are connected."""
    told = _differences(groups, sets)
    near, far = told.where("near"), told.where("not near")
    near = saved(near.join(_marked(near, far).select("family", "id"), ["family", "id"], "left_semi"))
    pairs = saved(_meeting(near, far).union(_meeting(far, far)).distinct())
    through = told.where("near and component != family").select(F.col("component").alias("a"), F.col("family").alias("b"))
    return _confirmed(pairs, sets).select(F.col("from").alias("a"), F.col("to").alias("b")).union(through).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b, …) whose whole shingle sets are similar."""
    ones, twos = (sets.select(F.col("id").alias(end), F.col("shingles").alias(name)) for end, name in (("a", "one"), ("b", "two")))
    return saved(pairs.join(ones, "a").join(twos, "b").where(_similar(F.col("one"), F.col("two"))).drop("one", "two"))


def _still_apart(groups: DataFrame) -> DataFrame:
    """Members of the groups that hold several components."""
    apart = groups.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return saved(groups.join(apart.select("band"), "band"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Every document with the size of its shingle set, its component's least doc_id, and whether it is that one."""
    found = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The same columns, with one document, that of the least doc_id, of each group of near copies."""
    return docs.join(duplicate_report(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
