"""Candidate families: rows that share a key hang together, without listing their pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components

#: Classes of ids that ``likely`` tells apart, a bit each (8 MB).
ID_CLASSES = 1 << 26
#: Low bits of a class that one of Spark's bitmaps holds.
PAGE_BITS = 15


def families(keys: DataFrame) -> DataFrame:
    """``node`` and ``family`` of all nodes that share a key with another; ``keys`` has key and node."""
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("key", "hub")
    return hung(keys.join(hubs, "key").select("node", "hub"))


def hung(links: DataFrame) -> DataFrame:
    """``node`` and ``family`` of all nodes that ``links`` (pairs of nodes) connect."""
    found = components(links)
    return found.select("node", F.col("component").alias("family")).union(found.select("component", "component").distinct())


def in_blocks(members: DataFrame, most: int) -> DataFrame:
    """Deal each family into blocks and place every member where its block meets another.

    ``members`` has node, family and size; a block's sizes add up to about
    ``most``.  The result has node, family, one and two: the rows of each
    (family, one, two) fit in a task, and any two members share one.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "family").select("node", "family", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return placed.select("node", "family", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))


def likely(docs: DataFrame, ids: DataFrame, how: str = "left_semi", on: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows of ``docs`` whose ``on`` may be in ``ids``, or with ``left_anti`` those whose isn't.

    Only one bit for each of ``ID_CLASSES`` classes is broadcast, so that a
    later join on the same columns needn't move the texts of most other rows.
    """
    found = F.pmod(F.xxhash64(*(F.col(c).cast("long") for c in on)), F.lit(ID_CLASSES))
    marks = ids.select(found.alias("_class")).groupBy(F.shiftright("_class", PAGE_BITS).alias("_page"))
    marks = marks.agg(F.bitmap_construct_agg(F.col("_class").bitwiseAND((1 << PAGE_BITS) - 1)).alias("_marks"))
    own = F.pmod(F.xxhash64(*(docs[c].cast("long") for c in on)), F.lit(ID_CLASSES))
    place = own.bitwiseAND((1 << PAGE_BITS) - 1).cast("int")
    byte = F.conv(F.hex(F.substring(marks["_marks"], F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), place.bitwiseAND(7))), F.lit(2)) == 1
    return docs.join(F.broadcast(marks), (F.shiftright(own, PAGE_BITS) == marks["_page"]) & marked, how)


def walk(sets: list[np.ndarray], near: Callable[[int, np.ndarray], np.ndarray], linked: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each set, the first set of its connected group.

    From each set the walk goes to all sets not reached yet.  ``near(at,
    others)`` drops those that surely have no link with ``at``; ``linked(at,
    others, common)`` decides from the number of common elements.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    mine = np.zeros(ids.max(initial=0) + 1, np.int64)
    root, unseen = np.arange(len(sets)), np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not unseen[start]:
            continue
        unseen[start] = False
        todo = [start]
        while todo:
            at = todo.pop()
            others = np.flatnonzero(unseen)
            others = near(at, others) if len(others) else others
            if not len(others):
                continue
            own, length = ids[first[at] : first[at + 1]], sizes[others]
            mine[own] = 1
            begin = np.cumsum(length) - length
            common = np.add.reduceat(mine[ids[np.arange(length.sum()) + np.repeat(first[others] - begin, length)]], begin)
            mine[own] = 0
            found = linked(at, others, common)
            root[found], unseen[found] = start, False
            todo += found.tolist()
    return root
