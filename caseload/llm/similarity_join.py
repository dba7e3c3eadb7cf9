"""Near duplicates: documents whose sets of word n-grams reach a Jaccard similarity.

Two sets that are similar enough share some shingles among their first ones, in any fixed order
of shingles (the prefix filter; the longer the prefixes, the more they must share). The order here
puts shingles of few documents first, so a passage that many documents quote brings them together
only if they consist of it. Sets with the same prefix and size form one group; groups meet on the shingles of their prefixes, pairs of groups
are filtered by size and by the places of the shared shingle, and the members of those that
remain are compared in full.

Only connections are asked for, not pairs. So each group is first compared with one hub in a few
of the lists of groups that share a shingle, then with another hub in long ones; groups that this
connects aren't compared again, and a cluster of thousands of near copies doesn't unfold into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.components import connected_components
from caseload.operators.lookup import broadcast_if_small
from caseload.session import fresh_folder

# Documents are counted for shingles by this many cells of their hash. A crowded cell only moves
# its shingles back in the order; the join's result is the same for any order.
CELLS = 1 << 22
_BLOCKS = 64
# Tables of one or two numbers a row are sent to every executor up to this many rows.
BROADCAST_ROWS = 500_000
# In so many of its lists a group is compared with the list's hub before any other pairs are.
FIRST_LISTS = 4
# Lists of more sets than this get a second hub, and their pairs are made once, not for every list.
LONG_LIST = 8
# Shingles of at most so many different sets are rare: all pairs of sets that share one are few.
RARE_SETS = 64
_MULTIPLIER = 0x9E3779B97F4A7C15


def _byte_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    steps = np.full(length, base, np.uint64), np.full(length, pow(base, -1, 1 << 64), np.uint64)
    for s in steps:
        s[:1] = 1
        np.multiply.accumulate(s, out=s)
    return steps


class Shingler:
    """Hashes of the distinct n-word shingles of texts.

    Words are split at ASCII white space, with A-Z in lower case. A text of fewer words than ``n``
    has all of them as one shingle; one without words has none.
    """

    def __init__(self, n: int):
        self.n = n
        self.values = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.up, self.down = _byte_powers(1 << 16)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        data = np.frombuffer(b" ".join(words), np.uint8)
        if len(data) > len(self.up):
            self.up, self.down = _byte_powers(2 * len(data))
        # A shingle's hash is a difference of two running sums, shifted back to place 0.
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        ends = np.append(np.flatnonzero(data == 32), len(data))
        starts = np.concatenate([[0], ends[:-1] + 1])
        width = min(self.n, len(words))
        starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
        hashes = (sums[ends] - sums[starts]) * self.down[starts]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(_MULTIPLIER)
        hashes ^= hashes >> np.uint64(29)
        return np.unique(hashes)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CELLS)).astype(np.int64)


def _document_counts(documents: DataFrame, n: int) -> np.ndarray:
    """For each cell, the binary logarithm of how many shingles of documents fall into it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, counts = Shingler(n), np.zeros(CELLS, np.int32)
        for batch in batches:
            for text in batch.text:
                np.add.at(counts, _cells(shingles(text)), 1)
        # Past 65535 a cell is as crowded as can be, whatever its count.
        small = np.minimum(counts, 65535).astype(np.uint16).reshape(_BLOCKS, -1)
        yield pd.DataFrame({"block": range(_BLOCKS), "counts": [block.tobytes() for block in small]})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.uint16).astype(np.int64) for part in parts["counts"])
        return pd.DataFrame({"block": parts.block[:1], "counts": [np.log2(total + 1).astype(np.uint8).tobytes()]})

    schema = "block int, counts binary"
    # One byte a cell reaches the driver.
    blocks = documents.select("text").mapInPandas(count, schema).groupBy("block").applyInPandas(add_up, schema).collect()
    out = np.zeros((_BLOCKS, CELLS // _BLOCKS), np.uint8)
    for block, counts in blocks:
        out[block] = np.frombuffer(counts, np.uint8)
    return out.reshape(-1)


def _least_shared(size: Column | int) -> Column | int:
    """How many shingles the prefixes of two similar sets share at least, the smaller of ``size``."""
    return 1 + (F.floor(size / 12) if isinstance(size, Column) else size // 12)


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of ``n``-word shingles have at least ``percent`` percent
    of their union in common; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Documents without words have no shingles and no links. Rows without ``doc_id`` take part and
    have the component of the others. Repeated rows are linked. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "near_duplicates")
    counts = spark.sparkContext.broadcast(_document_counts(documents, n))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, ranks = Shingler(n), counts.value
        for batch in batches:
            found = []
            for text in batch.text:
                hashes = shingles(text)
                size = len(hashes)
                order = np.lexsort((hashes, ranks[_cells(hashes)]))
                prefix = hashes[order[: size - -(-percent * size // 100) + _least_shared(size)]] if size else hashes
                whole = np.bitwise_xor.reduce(hashes * np.uint64(_MULTIPLIER)) ^ hashes.sum(dtype=np.uint64) if size else np.uint64(0)
                found.append((size, whole.astype(np.int64), prefix.view(np.int64)))
            yield pd.DataFrame(found, columns=["size", "content", "prefix"]).assign(doc_id=batch.doc_id.values, row=batch.row.values)

    # Ids pass through pandas as text, since it rounds large numbers where one of them is null.
    documents.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        prefixes, "size long, content long, prefix array<long>, doc_id string, row long"
    ).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets").withColumn("doc_id", F.col("doc_id").cast("long"))

    # Documents with equal sets are one member; members with equal prefix and size are one group.
    group = F.xxhash64("size", "prefix").alias("group")
    sets = sets.withColumn("group", group)
    members = sets.where("size > 0").groupBy("content", "size", "group")
    members = members.agg(F.min("row").alias("row"), (F.count("*") > 1).alias("copied"))
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    # Only groups that share enough of their prefix with others can have partners. Copies of a group are
    # dropped where its shingles arrive, so a shingle's rows are its groups.
    groups_of_token = F.count("*").over(Window.partitionBy("token"))
    tokens = sets.select("group", F.explode("prefix").alias("token")).repartition("token").distinct()
    smallest_partner = F.ceil(F.col("size") * percent / 100)
    (
        tokens.withColumn("groups", groups_of_token)
        .where("groups > 1")
        .groupBy("group")
        .count()
        .join(members.select("group", "size").distinct(), "group")
        .where(F.col("count") >= _least_shared(smallest_partner))
        .select("group")
        .write.parquet(f"{path}/open_groups")
    )
    open_groups = spark.read.parquet(f"{path}/open_groups")
    (
        sets.join(broadcast_if_small(open_groups, BROADCAST_ROWS), "group", "left_semi")
        .groupBy("group", "size")
        .agg(F.first("prefix").alias("prefix"))
        .select("group", "size", F.posexplode("prefix").alias("place", "token"))
        .withColumn("groups", groups_of_token)
        .where("groups > 1")
        .write.parquet(f"{path}/postings")
    )
    postings = spark.read.parquet(f"{path}/postings")

    # And only their members need whole sets.
    several = members.groupBy("group").count().where("count > 1").select("group")
    involved = members.join(open_groups.union(several).distinct(), "group", "left_semi").select("row", "content", "copied")
    involved.write.parquet(f"{path}/involved")
    chosen = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(
        broadcast_if_small(spark.read.parquet(f"{path}/involved"), BROADCAST_ROWS), "row"
    )

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(n)
        for batch in batches:
            yield batch[["content", "copied"]].assign(hashes=[shingles(text).view(np.int64) for text in batch.text])

    chosen.mapInPandas(whole_sets, "content long, copied boolean, hashes array<long>").write.parquet(f"{path}/whole")
    whole = spark.read.parquet(f"{path}/whole")
    # A repeated row has brought its set several times; counts of sets need it once.
    whole = whole.where("not copied").unionByName(whole.where("copied").dropDuplicates(["content"])).drop("copied")

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.hashes_a, batch.hashes_b, strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs of members (``a`` < ``b``, by content) that are similar enough."""
        first = whole.select(F.col("content").alias("a"), F.col("hashes").alias("hashes_a"))
        second = whole.select(F.col("content").alias("b"), F.col("hashes").alias("hashes_b"))
        pairs.join(first, "a").join(second, "b").mapInPandas(similar, "a long, b long").write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def close(small: str, large: str) -> Column:
        """Whether sizes and places leave room for enough shared shingles; small.size <= large.size."""
        s, t = F.col(f"{small}.size"), F.col(f"{large}.size")
        rest = F.least(s - F.col(f"{small}.place"), t - F.col(f"{large}.place"))
        before = F.least(F.col(f"{small}.place"), F.col(f"{large}.place"))
        most = rest + before
        return (100 * s >= percent * t) & (100 * most >= percent * (s + t - most))

    # First links: in a few lists of each group, every group with the list's hub, the one with the
    # fewest rarer shingles and so the least edited copy; and the members of a group in a row. All
    # groups choose by the same order of shingles, so near copies mostly choose the same lists.
    chosen_lists = (
        postings.groupBy("group", "size")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("token", "place"))), 1, FIRST_LISTS).alias("lists"))
        .select("group", "size", F.inline("lists"))
    )
    chosen_lists.join(members.groupBy("group").agg(F.min("content").alias("content")), "group").select(
        "token", F.struct("size", "content", "place").alias("entry")
    ).write.parquet(f"{path}/chosen_lists")
    lists = spark.read.parquet(f"{path}/chosen_lists")

    def spokes_of(pairs: DataFrame) -> DataFrame:
        """Pairs of an ``entry`` with the ``hub`` of its list, unless size and place rule them out."""
        pairs = pairs.select(F.least("entry", "hub").alias("x"), F.greatest("entry", "hub").alias("y")).where(close("x", "y"))
        return pairs.select("x.content", F.col("y.content").alias("other"))

    def ordered_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct()

    hubs = lists.groupBy("token").agg(F.min_by("entry", F.struct("entry.place", "entry.content")).alias("hub"))
    spokes = spokes_of(lists.join(hubs, "token").where("entry.content != hub.content"))
    row = F.lead("content").over(Window.partitionBy("group").orderBy("content"))
    within = members.select("content", row.alias("other")).where("other is not null")
    links = verified(ordered_pairs(spokes.unionByName(within)), "first_links")
    known = connected_components(links, f"{path}/first_components")

    # A few copies of a large cluster differ too much from its first hubs. Every long list now takes a
    # hub of its own at random, mostly one of the large cluster, so each copy left over meets many others.
    placed = (
        postings.where(F.col("groups") > LONG_LIST)
        .join(members.select("group", "content"), "group")
        .join(known.withColumnRenamed("node", "content"), "content", "left")
        .select("token", F.struct("size", "content", "place").alias("entry"), F.coalesce("component", "content").alias("component"))
    )
    placed.write.parquet(f"{path}/long_lists")
    placed = spark.read.parquet(f"{path}/long_lists")
    drawn = F.min_by(F.struct("entry", "component"), F.xxhash64("token", "entry.content")).alias("drawn")
    hubs = placed.groupBy("token").agg(drawn, F.min("component").alias("l"), F.max("component").alias("m")).where("l < m")
    hubs = hubs.select("token", F.col("drawn.entry").alias("hub"), F.col("drawn.component").alias("hub_component"))
    spokes = spokes_of(placed.join(hubs, "token").where("component != hub_component"))
    links = links.unionByName(verified(ordered_pairs(spokes), "second_links"))
    known = connected_components(links, f"{path}/second_components")

    # Then every pair of members that share a shingle and aren't connected yet. Shingles that no other
    # set has can't be in common, which bounds the size of a member's partners (``reach``). Where most
    # of a set's shingles are frequent, as in a large cluster, a partner either shares a rare one or
    # has only frequent ones in common, which bounds its size further (``near_reach``).
    entries = whole.select("content", F.explode("hashes").alias("token"))
    spread = entries.groupBy("token").agg(F.min("content").alias("content"), F.count("*").alias("sets"))
    own = spread.where("sets = 1").groupBy("content").agg(F.count("*").alias("own"))
    entries.join(spread.where(F.col("sets").between(2, RARE_SETS)).select("token"), "token").write.parquet(f"{path}/rare")
    rare = spark.read.parquet(f"{path}/rare")

    def largest_partner(common: Column, size: Column) -> Column:
        """The largest size of a set similar to one of ``size`` if they have ``common`` shingles."""
        return F.floor(100 * common / percent) + common - size

    common = F.col("size") - F.coalesce("own", F.lit(0))
    frequent = common - F.coalesce("rare", F.lit(0))
    (
        members.select("content", "group", "size")
        .join(known.withColumnRenamed("node", "content"), "content", "left")
        .join(own, "content", "left")
        .join(rare.groupBy("content").agg(F.count("*").alias("rare")), "content", "left")
        .select(
            "content",
            "group",
            "size",
            F.coalesce("component", "content").alias("component"),
            largest_partner(common, F.col("size")).alias("reach"),
            F.when(2 * frequent >= common, frequent).alias("frequent"),
        )
        .withColumn("near_reach", F.coalesce(largest_partner(F.col("frequent"), F.col("size")), "reach"))
        .write.parquet(f"{path}/labelled")
    )
    labelled = spark.read.parquet(f"{path}/labelled")
    lists = postings.join(labelled.select("content", "group", "component", "near_reach"), "group")
    open_lists = lists.groupBy("token").agg(
        F.min("component").alias("l"), F.max("component").alias("m"), F.min("size").alias("least_size")
    )
    lists = lists.join(open_lists.where("l < m").drop("l", "m"), "token").where("near_reach >= least_size").drop("least_size")
    lists.write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    long_lists = lists.groupBy("token").count().where(F.col("count") > LONG_LIST).select("token")
    x = lists.join(long_lists, "token", "left_anti")
    x, y = x.alias("x"), x.alias("y")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component"))
    ordered = F.struct("x.size", "x.content") < F.struct("y.size", "y.content")
    in_reach = (F.col("x.size") <= F.col("y.near_reach")) & (F.col("y.size") <= F.col("x.near_reach"))
    # The closer two sizes are, the more must be in common and the shorter are the prefixes that show it.
    needed = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent)) - _least_shared(F.col("x.size"))
    early = (F.col("x.place") < F.col("x.size") - needed) & (F.col("y.place") < F.col("y.size") - needed)
    pair = [F.col("x.content").alias("content"), F.col("y.content").alias("other"), F.col("x.size").alias("size")]
    across = x.join(y, apart & ordered & in_reach & early & close("x", "y")).select(*pair, F.lit(1).alias("shared"))
    # Copies in a large cluster meet in dozens of long lists. Each pair is made in the first of them only.
    crowded = lists.join(long_lists, "token", "left_semi")
    crowded = crowded.join(crowded.groupBy("content").agg(F.array_sort(F.collect_set("token")).alias("tokens")), "content")
    x, y = crowded.alias("x"), crowded.alias("y")
    both = F.array_intersect("x.tokens", "y.tokens")
    once = x.join(y, apart & ordered & in_reach & close("x", "y") & (both[0] == F.col("x.token")))
    across = (
        across.unionByName(once.select(*pair, F.size(both).alias("shared")))
        .groupBy("content", "other", "size")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= _least_shared(F.col("size")))
        .select("content", "other")
    )
    marked = rare.join(labelled.where("100 * reach >= size * " + str(percent)), "content")
    x, y = marked.where("frequent is not null").alias("x"), marked.alias("y")
    in_reach = (F.col("x.size") <= F.col("y.reach")) & (F.col("y.size") <= F.col("x.reach")) & (F.col("y.size") > F.col("x.near_reach"))
    by_rare = x.join(y, apart & in_reach).groupBy(
        F.col("x.content").alias("content"), F.col("y.content").alias("other"), "x.size", "x.frequent", F.col("y.size").alias("other_size")
    )
    by_rare = by_rare.agg(F.count("*").alias("shared")).where(
        F.col("other_size") <= largest_partner(F.col("frequent") + F.col("shared"), F.col("size"))
    )
    across = across.unionByName(by_rare.select("content", "other"))
    x, y = labelled.join(several, "group", "left_semi").alias("x"), labelled.alias("y")
    inside = x.join(y, (F.col("x.group") == F.col("y.group")) & (F.col("x.component") < F.col("y.component")))
    inside = inside.select(F.col("x.content").alias("content"), F.col("y.content").alias("other"))
    links = links.unionByName(verified(ordered_pairs(across.unionByName(inside)), "other_links"))
    components = connected_components(links, f"{path}/components").withColumnRenamed("node", "content")

    # Components are named by their smallest document.
    classes = sets.where("size > 0").groupBy("content").agg(F.min("doc_id").alias("least")).join(components, "content", "left")
    classes = classes.withColumn("component", F.coalesce("component", "content"))
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes.join(names, "component").select("content", "component_id").write.parquet(f"{path}/classes")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(spark.read.parquet(f"{path}/classes"), "content", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")
    )
