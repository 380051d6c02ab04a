"""The tree of shared beginnings of conversations, by ROLLUP over their turns.

Each conversation is a row with an id of each turn in a column of its own.
``ROLLUP`` over these columns groups the conversations by every prefix at
once, and ``grouping_id`` tells how long it is.  A second ``ROLLUP``, over the
nodes found, adds up what lies below each of them.  A block has a limited
number of columns; conversations that still share their beginning go on in a
further block, where the node that they have reached stands for all turns
before.  What a single conversation says after that needs no grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.staging import staged

BLOCK = 8  # turns that are columns of one block
_IDS = 1000  # conversation ids made into one text before they meet the others of their node


def _in_columns(turns: DataFrame, conversations: DataFrame | None, size: int) -> DataFrame:
    """``(conv_id, block, n_turns, t1 ... t<size>)``: each conversation cut into blocks of turn ids.

    A turn id is the length of the text and a digest of role and text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.concat_ws(":", F.octet_length(text), F.md5(F.concat_ws(":", F.char_length(role), F.concat(role, text))))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_id.alias("id"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    whole = Window.partitionBy("conv_id")
    place = F.row_number().over(whole.orderBy(F.col("id").isNull(), F.asc_nulls_first("turn"), "id")) - 1
    numbered = (rows.filter("conv_id is not null")
                .select("conv_id", "id", place.alias("place"), F.count("id").over(whole).alias("n_turns")))
    return (numbered.groupBy("conv_id", F.floor(F.col("place") / size).alias("block"), "n_turns")
            .agg(*[F.max(F.when(F.col("place") % size == i, F.col("id"))).alias(f"t{i + 1}") for i in range(size)]))


def _path(columns: list[str], upto: Column | None = None) -> Column:
    """A key of the turns in ``columns``, or of the first ``upto`` of them, after those of ``base``."""
    ids = [F.col(c) if upto is None else F.when(upto > i, F.col(c)) for i, c in enumerate(columns)]
    return F.md5(F.concat_ws(" ", "base", *ids))


def _nodes(members: DataFrame, columns: list[str]) -> DataFrame:
    """A row for each prefix of the members' turns in this block, from none to all columns.

    ``last`` is the number of turns that the longest member has left; groups
    that reach beyond it are no nodes.
    """
    ids = ", ".join(columns)
    return members.sparkSession.sql(f"""
        SELECT * FROM (
            SELECT base, {ids}, {len(columns)} - bit_count(grouping_id()) AS level,
                   min(conv_id) AS conv_id, count(*) AS n_convs, max(n_left) AS last
            FROM {{members}} GROUP BY base, ROLLUP ({ids}))
        WHERE level <= last""", members=members)


def _subtrees(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """The nodes with the leaves and savings below them, and how many nodes each level below has."""
    ids = ", ".join(columns)
    levels = ", ".join(f"count_if(level = {i})" for i in range(1, len(columns) + 1))
    return nodes.sparkSession.sql(f"""
        SELECT *, coalesce(get(n_at, level), n_next) AS n_children FROM (
            SELECT base, {ids}, {len(columns)} - bit_count(grouping_id()) AS level,
                   min(conv_id) AS conv_id, max(n_convs) AS n_convs, array({levels}) AS n_at, max(n_next) AS n_next,
                   sum(n_leaves) AS n_leaves, sum(saved) AS saved, max(level) AS last
            FROM {{nodes}} GROUP BY base, ROLLUP ({ids}))
        WHERE level <= last""", nodes=nodes)


def _id_digests(ended: DataFrame) -> DataFrame:
    """``(path, ends_sha256)``: a digest of the ids, in order, of the conversations in ``ended(path, conv_id)``.

    A digest is taken from front to end, so the ids of a node have to meet.
    They are first sorted and joined to texts all over the cluster, and only
    these texts pass through one task, one after the other.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, ids = batch["path"].to_pylist(), batch["conv_id"].to_pylist()
            begins = [i for i in range(len(ids)) if i == 0 or paths[i] != paths[i - 1]] + [len(ids)]
            cuts = [i for a, b in zip(begins, begins[1:], strict=False) for i in range(a, b, _IDS)] + [len(ids)]
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([paths[i] for i in cuts[:-1]], pa.string()),
                "first": pa.array([ids[i] for i in cuts[:-1]], pa.int64()),
                "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sha = None, hashlib.sha256()
        for batch in batches:
            done: dict[str, str] = {}
            for own, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == path:
                    sha.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done[path] = sha.hexdigest()
                path, sha = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.string()), pa.array(done.values(), pa.string())],
                                             names=["path", "ends_sha256"])
        if path is not None:
            yield pa.RecordBatch.from_pydict({"path": [path], "ends_sha256": [sha.hexdigest()]})

    return (ended.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(join, "path string, first long, ids string")
            .repartition("path").sortWithinPartitions("path", "first")
            .mapInArrow(digest, "path string, ends_sha256 string"))


def _result(depth: Column, parent: Column, ends: Column) -> list[Column | str]:
    return ["conv_id", depth.cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs", "n_children",
            "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce(ends, F.sha2(F.lit(""), 256)).alias("ends_sha256")]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, size: int = BLOCK) -> DataFrame:
    """The tree of the distinct beginnings of all conversations in ``turns(conv_id, turn, role, text)``.

    A node is a sequence of turns, compared by role and text, from the root
    without turns to whole conversations; its members are the conversations
    that begin with it.  One row for each node:

    * ``conv_id``, the least member, which with ``depth`` names the node; ``parent_conv_id``;
    * ``n_convs`` members, ``n_children``, and ``n_leaves``, the nodes without children below it;
    * ``saved_tokens``: bytes of text that need no second processing where members share it, below it and in it;
    * ``ends_sha256``: of the ids of the members that end here, ascending and joined by commas.

    Turns are in order of ``turn``, NULL first; equal numbers in an order
    that depends on role and text alone.  A NULL role or text is empty.  Rows
    without ``conv_id`` are left out.  ``conversations(conv_id)`` adds
    conversations that may have no turns.  Without any conversation there is
    no row.  Other columns are ignored.  There is a round for every ``size``
    turns that two or more conversations share from their beginning.
    """
    columns = [f"t{i + 1}" for i in range(size)]
    table = staged(_in_columns(turns, conversations, size), "prefix-tree")
    root = table.agg(F.min("conv_id")).first()[0]
    going_on = table.filter("block = 0").select(
        "conv_id", F.lit(root).cast("long").alias("base"), F.col("n_turns").alias("n_left"))
    blocks: list[tuple[DataFrame, DataFrame]] = []
    while True:
        here = table.filter(F.col("block") == len(blocks)).select("conv_id", *columns)
        members = staged(going_on.join(here, "conv_id").withColumn("path", _path(columns)), "prefix-tree")
        nodes = staged(_nodes(members, columns).withColumn("path", _path(columns)), "prefix-tree")
        blocks.append((members, nodes))
        shared = nodes.filter(f"level = {size} and last > {size} and n_convs > 1")
        if shared.isEmpty():
            break
        going_on = (members.filter(f"n_left > {size}").select("conv_id", "path", F.col("n_left") - size)
                    .toDF("conv_id", "path", "n_left").join(shared.select("path", F.col("conv_id").alias("base")), "path")
                    .drop("path"))
    found, below = [], None
    for number, (members, nodes) in reversed(list(enumerate(blocks))):
        done = number * size
        alone = (F.col("level") == size) & (F.col("last") > size) & (F.col("n_convs") == 1)
        text_bytes = F.coalesce(*[F.split_part(c, F.lit(":"), F.lit(1)).cast("long") for c in reversed(columns)], F.lit(0))
        own = (nodes.filter("level > 0" if number else "true")
               .withColumn("n_next", F.when(alone, 1).otherwise(0).cast("long"))
               .withColumn("n_leaves", F.when(alone | (F.col("last") == F.col("level")), 1).otherwise(0).cast("long"))
               .withColumn("saved", (F.col("n_convs") - 1) * text_bytes))
        if below is not None:
            deep = own.filter(f"level = {size}").join(below, F.col("conv_id") == F.col("node"), "left").select(
                *[c for c in own.columns if c not in ("n_next", "n_leaves", "saved")],
                F.coalesce("more_children", "n_next").alias("n_next"), F.coalesce("more_leaves", "n_leaves").alias("n_leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
            own = own.filter(f"level < {size}").unionByName(deep)
        trees = staged(_subtrees(own, columns).withColumn("path", _path(columns)).withColumn(
            "parent", F.when(F.col("level") > 1, _path(columns, F.col("level") - 1)).otherwise(F.col("path")))
            .drop(*columns, "n_at", "n_next", "last"), "prefix-tree")
        below = trees.filter("level = 0").select(
            F.col("base").alias("node"), F.col("n_children").alias("more_children"),
            F.col("n_leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        parents = trees.filter(f"level between 1 and {size - 1}").select(
            F.col("path").alias("parent"), F.col("conv_id").alias("above"))
        ends = _id_digests(members.filter(f"n_left <= {size}").select("path", "conv_id"))
        above = F.when(F.col("level") > 1, F.col("above")).when(F.col("level") == 1, F.col("base"))
        found.append(trees.filter("level > 0" if number else "true").join(parents, "parent", "left").join(ends, "path", "left")
                     .select(_result(F.col("level") + done, above, F.col("ends_sha256"))))
        # From here on a conversation without company is a chain of nodes.
        chain = (nodes.filter(alone).select("conv_id", "last", "n_convs", F.explode(F.sequence(
                     F.lit(size + 1).cast("long"), "last")).alias("level"))
                 .withColumn("n_children", (F.col("level") < F.col("last")).cast("long"))
                 .withColumn("n_leaves", F.lit(1).cast("long")).withColumn("saved", F.lit(0).cast("long")))
        found.append(chain.select(_result(
            F.col("level") + done, F.col("conv_id"),
            F.when(F.col("level") == F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)))))
    tree = found[0]
    for part in found[1:]:
        tree = tree.unionByName(part)
    return tree


def conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all ``conversations``, to see how much text their beginnings share."""
    return prefix_tree(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
