"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every document.

Documents of one language form a binary hash tree, and the trees' tops form another
one, whose top is the dataset's root. Who keeps the manifest can later tell which
documents have changed, and anyone can check one document against the root alone.

Proofs come from pointer jumping. At first, a node holds only its sibling's digest, the
segment from itself to its parent. A self-join then appends the segment that the
node at the segment's end holds, which doubles the distance, until every leaf reaches the
top. Only nodes on levels that a later join starts or continues from stay in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foyer.llm.common import written
from foyer.operators.ordering import numbered

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS_AT_ONCE = 10  # levels of a tree that one grouping of its nodes builds
MOST_BROADCAST = 20_000  # nodes with their segments; more are joined by a shuffle


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over each field's size in bytes, a colon and its text; a null field is a dash."""
    def packed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return _hash(*map(packed, fields))


def _leaves(docs: DataFrame, id_col: str, group_col: str, fields: tuple[str, ...]) -> DataFrame:
    """One slim row per document. ``copy`` numbers the rows that share an id."""
    lang = F.col(group_col).cast("string")
    leaves = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.concat(F.lit("="), lang), F.lit("")).alias("tree"),
                         leaf_digest(*map(F.col, fields)).alias("digest"))
    return leaves.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest", "tree")))


def _next_level(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, 1))
    return F.transform(pairs, lambda i: _hash(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _built(base: DataFrame, level: int) -> DataFrame:
    """The nodes above those of one level, and these themselves, up to LEVELS_AT_ONCE levels higher."""
    runs = base.groupBy("tree", "height", F.shiftright("position", LEVELS_AT_ONCE).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"))
    steps = F.least(F.lit(LEVELS_AT_ONCE), F.col("height") - level)
    higher = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    levels = F.aggregate(higher, F.array(F.col("nodes.digest")),
                         lambda done, _: F.concat(done, F.array(_next_level(F.element_at(done, -1)))))
    rows = runs.select("tree", "height", "run", F.col("nodes.row").alias("rows"), F.posexplode(levels).alias("up", "row"))
    rows = rows.select("tree", "height", "run", "rows", "up", F.col("row").alias("level_nodes"),
                       F.posexplode("row").alias("i", "digest"))
    first = F.call_function("shiftleft", F.col("run"), F.lit(LEVELS_AT_ONCE) - F.col("up"))
    return rows.select(
        "tree", "height", (F.col("up") + level).alias("level"), (first + F.col("i")).alias("position"), "digest",
        F.when(F.col("up") == 0, F.get("rows", F.col("i"))).alias("row"),
        F.unhex(F.coalesce(F.get("level_nodes", F.col("i").bitwiseXOR(F.lit(1))), F.lit(""))).alias("sibling"))


def _proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash trees over numbered leaves (``tree``, ``position``, ``total``, ``digest``, ``row``).

    Returns the leaves with the ``siblings`` on their way up (empty where a node is
    alone), and the digest of each tree's top.
    """
    height = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0)
    base = leaves.select("tree", height.alias("height"), "position", "digest", "row")
    top = base.agg(F.max("height")).first()[0] or 0
    parts = []
    for level in range(0, top + 1, LEVELS_AT_ONCE):
        built = written(_built(base, level), "nodes")
        goes_on = F.col("level") == level + LEVELS_AT_ONCE
        parts.append(built.filter(~goes_on))
        base = built.filter(goes_on).drop("level", "sibling")
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part.withColumn("row", F.lit(None).cast(nodes.schema["row"].dataType)))
    tops = nodes.filter("level = height").select("tree", F.col("digest").alias("top"))
    paths = nodes.select("tree", "level", "position", "digest", "row", F.when(
        F.col("level") < F.col("height"), F.array("sibling")).otherwise(F.array().cast("array<binary>")).alias("siblings"))
    distance = 1
    while distance < top:
        starts = paths.filter(F.col("level") % (2 * distance) == 0)
        ends = paths.filter(F.col("level") % (2 * distance) == distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("position").alias("end"),
            F.col("siblings").alias("further"))
        if ends.count() <= MOST_BROADCAST:
            ends = F.broadcast(ends)
        paths = written(starts.withColumn("end", F.shiftright("position", distance))
                        .join(ends, ["tree", "level", "end"], "left")
                        .select("tree", "level", "position", "digest", "row", F.concat("siblings", F.coalesce(
                            "further", F.array().cast("array<binary>"))).alias("siblings")), "paths")
        distance *= 2
    return paths.filter("level = 0").drop("level"), tops


def build_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
                   fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest of ``docs``: one row per document with its proof.

    Leaves of a language ascend by id; languages follow each other in byte order,
    documents without one first. A node without a neighbour is hashed alone.

    Columns: ``doc_id``, ``copy``, ``leaf``, ``subroot`` (of the language), ``root``,
    ``position`` and ``siblings`` (from the leaf to the subroot), ``group_position``
    and ``group_siblings`` (from there to the root).

    A null in any field is told apart from an empty text. Rows that share an id
    count each, in the order of their digests. Other columns are not read. An
    empty table gives an empty manifest.
    """
    leaves = written(_leaves(docs, id_col, group_col, fields), "leaves")
    ordered = numbered(leaves, [F.col("doc_id"), F.col("digest")], "tree")
    paths, subroots = _proofs(ordered.select("tree", "position", "total", "digest", F.struct("doc_id", "copy").alias("row")))
    groups = numbered(written(subroots, "subroots"), [F.col("tree")])
    group_paths, roots = _proofs(groups.select(F.lit("").alias("tree"), "position", "total", F.col("top").alias("digest"),
                                               F.struct("tree").alias("row")))
    above = group_paths.join(roots, "tree").select(
        F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"),
        F.col("position").alias("group_position"), F.col("siblings").alias("group_siblings"))
    return paths.join(above, "tree").select(
        "row.doc_id", "row.copy", F.col("digest").alias("leaf"), "subroot", "root", "position", "siblings",
        "group_position", "group_siblings")


def proof_digest(siblings: Column) -> Column:
    """SHA-256 over the digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.lower(F.hex(s))), ""), 256)


def folded(digest: Column, position: Column, siblings: Column) -> Column:
    """The top of a tree, recomputed from a node's digest, its position and the siblings on its way up."""
    def up(below: Column, sibling: Column) -> Column:
        other = F.lower(F.hex(sibling))
        joined = F.when(below["at"] % 2 == 0, F.concat(below["digest"], other)).otherwise(
            F.concat(other, below["digest"]))
        return F.struct(F.sha2(joined, 256).alias("digest"), F.shiftright(below["at"], 1).alias("at"))

    return F.aggregate(siblings, F.struct(digest.alias("digest"), position.alias("at")), up)["digest"]


def check_documents(manifest: DataFrame, docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
                    fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check documents as they are now against a manifest.

    Each document's leaf is computed anew and carried to the root along the
    manifest's proof. Returns the manifest's columns with ``found_leaf``,
    ``folded_root`` and ``verified``. A document that has gone has no
    ``found_leaf``, one that the manifest doesn't know has no ``leaf``; neither is
    verified. Rows that share an id are compared in the order of their digests.
    """
    found = _leaves(docs, id_col, group_col, fields).select(
        F.col("doc_id").alias("found_id"), F.col("copy").alias("found_copy"), F.col("digest").alias("found_leaf"))
    both = manifest.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("copy") == F.col("found_copy")),
                         "full")
    subroot = folded(F.col("found_leaf"), F.col("position"), F.col("siblings"))
    return (both.withColumn("doc_id", F.coalesce("doc_id", "found_id"))
            .withColumn("copy", F.coalesce("copy", "found_copy")).drop("found_id", "found_copy")
            .withColumn("folded_root", folded(subroot, F.col("group_position"), F.col("group_siblings")))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
