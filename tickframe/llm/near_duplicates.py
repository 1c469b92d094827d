"""Near-duplicate texts by weighted MinHash.

A text is a bag of five-word shingles, each weighted by how often it occurs.
Two texts are linked when the weighted Jaccard similarity of their bags is at
least 0.8, and linked texts, directly or through others, form one class.

1. *BagMinHash signatures.* Every shingle runs Poisson processes over its
   weight, cut into the cells [0,1), [1,2), [2,4), ...; a point counts for a
   text if it lies below the shingle's weight there. The earliest point of
   each signature component agrees between two texts with a probability equal
   to their weighted Jaccard similarity.
2. *Bands.* Texts that agree on all components of a band are compared.
   Within a band, a few leaders are compared with all members first, which
   joins most of a large group of copies at about one comparison per member.
   Members that are still outside the band's largest class are then compared
   with all others of the band, block by block, so no link is skipped.
3. *Verification* counts the overlap of both bags.

Identical texts are one class from the start, and only one of them takes part
in the search. Null texts count as empty; texts without words are copies of
each other only when identical. Repeated rows and repeated or null ids are
fine: every input row gets its class."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.text_bytes import hash_spans, mix, text_blocks, word_spans
from tickframe.workspace import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A pair at the similarity limit shares no band with a probability of 6 in 100,000.
BANDS = 32
BAND_ROWS = 6
#: Members of a band on each side of a block of comparisons.
BLOCK_MEMBERS = 256
#: Links in a partition of the search for classes; a few links aren't spread over many small files.
PARTITION_LINKS = 1 << 20
#: Distinct elements whose overlap is counted at a time.
BLOCK_ELEMENTS = 1 << 14

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block: the text's index, the
    shingle's hash and its count. A text of fewer words is one shingle."""
    starts, ends, before = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    counts = np.diff(before)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    left = before[text + 1] - np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = shingles * _STEP + np.where(left > k, padded[k : k + len(words)], np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | (np.arange(len(words)) == before[text])
    text, shingles = text[whole], mix(shingles[whole])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    at = np.flatnonzero(first)
    return text[at], shingles[at], np.diff(np.append(at, len(text)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def bag_signatures(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """One row of ``size`` arrival times per text; infinite for an empty bag."""
    weights = np.bincount(text, counts, n_texts)
    out = np.full((n_texts, size), np.inf)
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    cell = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(cell)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    seeds = mix(shingles[cell] + level.astype(np.uint64) * _STEP)
    owner, weight = text[cell], counts[cell]
    #: Points later than this are not drawn; texts with an unfilled component try again with more time.
    horizon = (np.log(size) + 4) / np.maximum(weights, 1)
    while len(owner):
        part, time, drawn, n = np.arange(len(owner)), np.zeros(len(owner)), 0, 1
        flat = np.full(n_texts * size, np.inf)
        while len(part):
            draw = np.arange(drawn + 1, drawn + n + 1, dtype=np.uint64) * _STEP
            bits = mix(seeds[part, None] + draw)
            times = time[:, None] + np.cumsum(-np.log(_uniform(bits)), axis=1) / (size * width[part, None])
            place = mix(bits ^ _STEP)
            component = ((place >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
            height = low[part, None] + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % width[part, None]
            counted = (times <= horizon[owner[part], None]) & (height < weight[part, None])
            np.minimum.at(flat, (owner[part, None] * size + component)[counted], times[counted])
            going = times[:, -1] <= horizon[owner[part]]
            part, time = part[going], times[going, -1]
            drawn, n = drawn + n, min(2 * n, 64)
        filled = flat.reshape(n_texts, size)
        done = np.isfinite(filled).all(axis=1)
        out[done] = np.minimum(out[done], filled[done])
        again = ~done[owner]
        owner, weight, seeds, low, width = owner[again], weight[again], seeds[again], low[again], width[again]
        horizon = horizon * 2
    return out


def band_hashes(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band."""
    bits = signatures.view(np.uint64).reshape(len(signatures), bands, rows)
    out = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :] * _STEP, len(bits), axis=0)
    for k in range(rows):
        out = mix(out * _STEP + bits[:, :, k])
    return out.view(np.int64)


def bag_elements(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bag as a set: the n-th copy of a shingle is an element of its own,
    so the overlap of two sets is the overlap of the bags. Returns the texts'
    indexes and 32-bit element hashes."""
    at = np.repeat(np.arange(len(text)), counts)
    copy = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text[at], (mix(shingles[at] + copy.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, data, offsets in text_blocks(batch.column(1)):
            n = len(offsets) - 1
            bag = shingle_bags(data, offsets)
            sizes = np.bincount(bag[0], bag[2], n).astype(np.int64)
            bands = band_hashes(bag_signatures(*bag, n, BANDS * BAND_ROWS), BANDS, BAND_ROWS)[sizes > 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, n), pa.array(sizes), _lists(bands.reshape(-1), np.where(sizes > 0, BANDS, 0)), batch.column(2).slice(i, n)],
                names=["text_key", "size", "bands", "doc_id"],
            )


def _element_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, data, offsets in text_blocks(batch.column(1)):
            n = len(offsets) - 1
            text, elements = bag_elements(*shingle_bags(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, n), _lists(elements, np.bincount(text, minlength=n))], names=["text_key", "elements"]
            )


def _points_at_roots(edges: DataFrame) -> bool:
    """Whether every node ``a`` has one edge, to a node ``b`` that has none of its own."""
    ends = edges.selectExpr("a AS node", "1 AS up", "0 AS down").union(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count() == 0


def linked_classes(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)`` as ``(node, root)``: every node
    that has a link, with the smallest node of its component.

    Alternates the large-star and small-star steps, which shorten paths until
    every node points at its root; each needs one minimum per node, so no
    component is gathered in one place."""
    edges = materialize(links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct())
    # No step adds links.
    partitions = edges.count() // PARTITION_LINKS + 1
    edges = edges.coalesce(partitions)
    while not _points_at_roots(edges):
        both = edges.union(edges.selectExpr("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.where("b > a").join(lowest, "a").selectExpr("b AS a", "m AS b")
        large = materialize(large.where("a <> b").distinct().coalesce(partitions))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").selectExpr("b AS a", "m AS b").union(lowest)
        edges = materialize(small.where("a <> b").distinct().coalesce(partitions))
    return edges.selectExpr("a AS node", "b AS root").union(edges.selectExpr("b", "b").distinct())


def _verified(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs whose bags overlap enough."""
    left = elements.selectExpr("text_key AS a", "elements AS of_a")
    right = elements.selectExpr("text_key AS b", "elements AS of_b")
    shared = pairs.join(left, "a").join(right, "b").selectExpr(
        "a", "b", "size(array_intersect(of_a, of_b)) AS common", "size(of_a) + size(of_b) AS total"
    )
    return shared.where(f"common >= {MIN_SIMILARITY} * (total - common)").select("a", "b")


def _led_pairs(members: DataFrame, leads: str) -> DataFrame:
    """The leaders of each band, each with the members of other classes whose
    size allows a link and that didn't lead before it."""
    leaders = members.where(leads).selectExpr("band", "text_key AS a", "size AS size_a", "place AS place_a", "root AS root_a")
    return (
        members.join(leaders, "band")
        .where("root <> root_a AND (place > place_a OR place = place_a AND text_key > a)")
        .where(f"least(size, size_a) >= {MIN_SIMILARITY} * greatest(size, size_a)")
        .selectExpr("a", "text_key AS b")
        .distinct()
    )


def _still_open(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The bands whose members are in more than one class."""
    members = members.drop("root").join(classes.selectExpr("node AS text_key", "root"), "text_key", "left")
    members = members.withColumn("root", F.coalesce("root", "text_key"))
    spread = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return materialize(members.join(spread.select("band"), "band", "left_semi"))


def _links_in_blocks(members: DataFrame, elements: DataFrame) -> DataFrame:
    """Links of the members outside their band's largest class.

    They are compared with the members of that class, once however many bands
    they share, and with those outside it in the same band."""
    largest = members.groupBy("band", "root").count().groupBy("band").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    placed = materialize(members.join(largest, "band").select("band", "text_key", "root", "largest"))
    outside = placed.where("root <> largest")
    several = outside.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    among = outside.join(several, "band", "left_semi").selectExpr("unhex(hex(band)) AS target", "text_key")
    few = outside.selectExpr("largest AS target", "text_key").union(among).distinct()
    rest = placed.where("root = largest").selectExpr("root AS target", "text_key").union(among).distinct()
    sides = materialize(few.selectExpr("*", "true AS minor").union(rest.selectExpr("*", "false AS minor")))
    blocks = sides.groupBy("target").agg(
        *(F.expr(f"ceil(count_if({side}) / {BLOCK_MEMBERS})").alias(name) for side, name in (("minor", "few"), ("NOT minor", "rest")))
    )
    dealt = sides.join(blocks, "target").selectExpr(
        "target", "text_key", "minor",
        "pmod(xxhash64(text_key), if(minor, few, rest)) AS own", "explode(sequence(1, if(minor, rest, few))) AS other",
    )
    rows = dealt.selectExpr("target", "text_key", "minor", "if(minor, own, other - 1) AS i", "if(minor, other - 1, own) AS j")
    return rows.join(elements, "text_key").groupBy("target", "i", "j").applyInArrow(_block_links, "a binary, b binary")


def _block_links(block: pa.Table) -> pa.Table:
    """A spanning forest of the links between both sides of a block."""
    block = block.combine_chunks()
    lists = block["elements"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    minor = block["minor"].to_numpy(zero_copy_only=False)
    rest, few = np.flatnonzero(~minor), np.flatnonzero(minor)
    _, element = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], np.repeat(np.arange(len(block)), sizes)[order]
    common = np.zeros((len(few), len(rest)), np.float32)
    for low in range(0, int(element[-1]) + 1, BLOCK_ELEMENTS):
        i, j = np.searchsorted(element, [low, low + BLOCK_ELEMENTS])
        bags = np.zeros((len(block), BLOCK_ELEMENTS), np.float32)
        bags[owner[i:j], element[i:j] - low] = 1
        common += bags[few] @ bags[rest].T
    linked = common >= MIN_SIMILARITY * (sizes[few][:, None] + sizes[rest][None, :] - common)
    group, found = np.arange(len(rest)), []
    for row, to in enumerate(map(np.flatnonzero, linked)):
        joined, at = np.unique(group[to], return_index=True)
        found += [(few[row], rest[k]) for k in to[at]]
        group[np.isin(group, joined)] = joined[0] if len(joined) else 0
    keys = block["text_key"]
    return pa.table({"a": keys.take(pa.array([a for a, _ in found], pa.int64())), "b": keys.take(pa.array([b for _, b in found], pa.int64()))})


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of every row of ``documents(doc_id, text)``.

    Returns ``doc_id``, ``text_key`` (the text's digest), ``class_key`` (the
    smallest digest of the class), ``class_id`` (the smallest id of the class)
    and ``class_rows``."""
    keyed = documents.selectExpr("unhex(md5(coalesce(text, ''))) AS text_key", "text", "doc_id")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = materialize(keyed.mapInArrow(_band_batches, f"text_key binary, size long, bands array<long>, doc_id {id_type}"))

    texts = rows.groupBy("text_key").agg(F.first("size").alias("size"), F.first("bands").alias("bands"))
    members = texts.selectExpr("text_key", "cast(size AS int) AS size", "explode(bands) AS band").repartition("band")
    place = "pmod(xxhash64(text_key), 1000003) / 1000003D"
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.expr(f"min({place})").alias("first_place")).where("n > 1")
    members = materialize(members.join(shared, "band").selectExpr("*", f"{place} AS place"))

    wanted = members.select("text_key").distinct()
    elements = materialize(
        keyed.join(wanted, "text_key", "left_semi")
        .select("text_key", "text")
        .dropDuplicates(["text_key"])
        .mapInArrow(_element_batches, "text_key binary, elements array<int>")
    )

    members = members.withColumn("root", F.col("text_key"))
    classes = linked_classes(_verified(_led_pairs(members, "place = first_place OR place <= 1 / n"), elements))
    members = _still_open(members, classes)
    classes = linked_classes(_links_in_blocks(members, elements).union(classes))

    classed = rows.select("doc_id", "text_key").join(classes.selectExpr("node AS text_key", "root"), "text_key", "left")
    classed = classed.selectExpr("doc_id", "text_key", "coalesce(root, text_key) AS class_key")
    totals = classed.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_rows"))
    return classed.join(totals, "class_key").select("doc_id", "text_key", "class_key", "class_id", "class_rows")


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """One row of each class of ``documents(doc_id, text, ...)``: the one with
    the smallest id, then text digest; null ids come last. All columns stay."""
    row_key = "md5(concat_ws('/', cast(doc_id AS string), hex({})))"
    classed = near_duplicate_classes(documents)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = classed.groupBy("class_key").agg(F.min_by(F.expr(row_key.format("text_key")), order).alias("row_key"))
    rows = documents.select(F.struct("*").alias("row"), F.expr(row_key.format("unhex(md5(coalesce(text, '')))")).alias("row_key"))
    # Repeated rows share a key; one of them is enough.
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
