"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

Every row is a leaf.  Within each partition the leaves stand in order, and every run of
``arity`` consecutive nodes becomes one node of the level above, until one is left; the
partitions' own roots are joined the same way into one.  Whoever holds the root can check
a single row with the digests beside its way up, and needs none of the other rows.

On every level each node looks up its siblings by their computed places, in an equijoin of
the level with itself.  The nodes in slot zero then emit their parents.  Proofs are put
together from the top down: the nodes of a run share what lies above them.  Digests are
hashed as hexadecimal text, but stored and shuffled as bytes, which are half as long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cellarlens.llm.places import numbered
from cellarlens.session import materialize

ARITY = 8
STEP = "array<struct<left:binary,right:binary>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value, a null as a dash."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda before, one: F.concat(before, one))


def _run_places(place: Column, arity: int) -> Column:
    """The places of a node's siblings, found by XOR in pairs and by slot offsets in longer runs, and its own."""
    if arity == 2:
        return F.array(place, place.bitwiseXOR(F.lit(1)))
    slot = place % arity
    return F.array(*(place - slot + (slot + offset) % arity for offset in range(arity)))


def _level(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` (tree, place, n, digest) with ``left`` and ``right``, the digests of the siblings on each side."""
    asking = nodes.select("tree", "place", "n", F.explode(_run_places(F.col("place"), arity)).alias("other"))
    beside = nodes.select("tree", F.col("place").alias("other"), "digest")
    run = F.sort_array(F.collect_list(F.struct("other", "digest"))).alias("run")

    def side(keep) -> Column:
        return _joined(F.filter("run", keep)["digest"])

    return (asking.join(beside, ["tree", "other"]).groupBy("tree", "place", "n").agg(run)
            .select("tree", "place", "n", F.filter("run", lambda node: node["other"] == F.col("place"))[0]["digest"].alias("digest"),
                    side(lambda node: node["other"] < F.col("place")).alias("left"),
                    side(lambda node: node["other"] > F.col("place")).alias("right")))


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes`` (tree, place, digest), stored, and the trees' roots.

    The roots have the columns tree, height (levels below) and digest.
    """
    sizes = materialize(nodes.groupBy("tree").agg(F.count("*").alias("n")), "tree-sizes")
    widest = sizes.agg(F.max("n")).first()[0] or 0
    nodes = nodes.join(sizes, "tree").select("tree", "place", "n", "digest")
    levels, roots = [], nodes.where("n = 1").select("tree", F.lit(0).alias("height"), "digest")
    while widest > 1:
        level = materialize(_level(nodes.where("n > 1"), arity), "tree-level")
        levels.append(level)
        widest = -(-widest // arity)
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("n") / arity).alias("n"),
            F.unhex(digest(_text(F.concat("left", "digest", "right")))).alias("digest"))
        roots = roots.union(nodes.where("n = 1").select("tree", F.lit(len(levels)), "digest"))
    return levels, roots


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Each leaf's place with the columns of its tree's row in ``tops`` (tree, height, path, ...), ``path`` lengthened.

    ``path`` leads from the leaf to the top and has the digests on either side of each step.
    """
    carried = [name for name in tops.columns if name not in ("tree", "height", "path")]

    def roots_at(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "path", *carried)

    above = roots_at(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        step = F.array(F.struct("left", "right"))
        below = (levels[height].withColumn("up", F.floor(F.col("place") / arity))
                 .join(above.withColumnRenamed("place", "up"), ["tree", "up"])
                 .select("tree", "place", F.concat(step, "path").alias("path"), *carried))
        above = below.union(roots_at(height))
    return above


def with_proofs(leaves: DataFrame, partition: str, order: str, *, arity: int = ARITY) -> DataFrame:
    """``leaves`` with ``subroot`` (of their partition), ``root`` (of all) and ``path``, each leaf's proof.

    A proof has one step per level, with the siblings' digests to the left and to the right
    as bytes.

    ``leaves`` has a column ``leaf`` with each row's digest.  Rows stand by ``order`` within
    their value of ``partition``, and partitions by their value in byte order, null first.
    A partition's only leaf is its subroot, and the only subroot is the root.  Rows that are
    equal in ``order`` stand in any order, so give them distinct ids.  An empty table has
    no root and gives an empty result.  The columns ``tree`` and ``place`` are reserved.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    digested = materialize(leaves.withColumn("tree", tree), "leaf-digests")
    placed = materialize(numbered(digested, "tree", order, "place"), "leaves")
    levels, roots = _climb(placed.select("tree", "place", F.unhex("leaf").alias("digest")), arity)
    subroots = materialize(numbered(roots.withColumn("all", F.lit("")), "all", "tree", "place"), "subroots")
    upper, top = _climb(subroots.select(F.col("all").alias("tree"), "place", "digest"), arity)
    whole = _descend(upper, top.select("tree", "height", F.array().cast(STEP).alias("path"), F.col("digest").alias("root")), arity)
    tops = subroots.join(whole.drop("tree"), "place").select(
        "tree", "height", "path", _text(F.col("digest")).alias("subroot"), _text(F.col("root")).alias("root"))
    return placed.join(_descend(levels, materialize(tops, "tree-tops"), arity), ["tree", "place"]).select(
        *leaves.columns, "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest of all digests in a proof, from the leaf's siblings up, left to right."""
    return digest(_text(_joined(F.transform(path, lambda step: F.concat(step["left"], step["right"])))))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its proof; equal to the known root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda below, step: digest(_text(step["left"]), below, _text(step["right"])))
