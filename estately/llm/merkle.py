"""A tree of digests over all documents: proof that a copy of a document is the one that was sealed.

Every document is a leaf. The leaves of a source, in the order of their ids, are hashed in runs of sixteen, run
over run, until one digest stands for the source; the sources' digests lead to the root in the same way. The
runs are stored as rows that name the run above them. A recursive query climbs these rows from the leaves, so a
document is checked against the root with nothing but the digests beside its own path.

Digests are lower-case hexadecimal SHA-256; what is hashed together is joined as text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estately.llm.storage import stored

RUN = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class DigestTree:
    """A sealed table of documents.

    ``leaves`` has a row per document and ``runs`` a row per run of digests (``members``, 32 bytes each). Both name
    the run above (``parent``, null at the root) and their ``place`` in it. ``sources`` has each source's digest.
    """

    leaves: DataFrame
    runs: DataFrame
    sources: DataFrame
    root: str | None


def leaf_digest(values: Mapping[str, Column]) -> Column:
    """The digest of a document's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [values[name].cast("string") for name in LEAF_COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within their group, and ``n``, the group's size.

    Rows are sorted across partitions and counted by partition, so no task holds a group.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    counts = ranged.groupBy(*group, "part").agg(F.count("*").alias("c"), F.min("row").alias("first"))
    of_group = Window.partitionBy(*group)
    before = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*[F.col(g).alias(f"its_{g}") for g in group], F.col("part").alias("its_part"),
                           (F.coalesce(F.sum("c").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("c").over(of_group).alias("n"))
    same = F.col("part") == F.col("its_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"its_{g}"))
    return ranged.join(counts, same).select(*rows.columns, (F.col("row") + F.col("shift")).alias("at"), "n")


def _above(tree: Column, level: int) -> tuple[Column, Column]:
    """The run above a digest at ``at`` among the ``n`` of its level, and its place there; null for a last one."""
    more = F.col("n") > 1
    run = F.concat_ws("/", tree, F.lit(str(level)), F.floor(F.col("at") / RUN).cast("string"))
    return F.when(more, run).alias("parent"), F.when(more, F.col("at") % RUN).cast("int").alias("place")


def _grow(digests: DataFrame, key: str, tree: Column) -> tuple[DataFrame | None, DataFrame]:
    """All runs over ``digests`` (``key``, ``at``, ``n``, ``digest``), and the last digest of each ``key``."""
    last, runs, level = digests.where("n = 1").select(key, "digest"), None, 0
    while not (digests := digests.where("n > 1")).isEmpty():
        level += 1
        members = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x.digest), "")
        digests = stored(digests.groupBy(key, F.floor(F.col("at") / RUN).alias("up"), F.ceil(F.col("n") / RUN).alias("n"))
                         .agg(members.alias("members"))
                         .select(key, F.col("up").alias("at"), "n", "members", F.sha2("members", 256).alias("digest")))
        own = F.concat_ws("/", tree, F.lit(str(level)), F.col("at").cast("string")).alias("id")
        grown = digests.select(key, own, F.unhex("members").alias("members"), *_above(tree, level + 1))
        runs = grown if runs is None else runs.union(grown)
        last = last.union(digests.where("n = 1").select(key, "digest"))
    return runs, last


def seal(docs: DataFrame, found: Mapping[str, Column] | None = None) -> DigestTree:
    """Build and store the tree of all ``docs``.

    ``found`` gives the values that a copy has in some of the columns, as expressions over ``docs``; the leaves'
    column ``found`` is the copy's digest then, and the document's own otherwise. Rows that repeat a ``doc_id``
    are leaves of their own, ordered by digest; null ids come first in their source, and so does the null source.
    An empty table has no root. Other columns aren't read.
    """
    own = {name: docs[name] for name in LEAF_COLUMNS}
    rows = docs.select("doc_id", "source", leaf_digest(own).alias("digest"), leaf_digest(own | dict(found or {})).alias("found"))
    leaves = stored(_numbered(rows, ["source"], ["doc_id", "digest"]))
    of_source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    runs, subroots = _grow(leaves, "source", of_source)
    subroots = stored(_numbered(subroots.withColumn("all", F.lit("all")), ["all"], ["source"]))
    top_runs, root = _grow(subroots, "all", F.lit("all"))
    root = root.first()

    parent, place = _above(F.lit("all"), 1)
    sources = stored(subroots.select(F.col("source").alias("of"), F.col("digest").alias("subroot"),
                                     parent.alias("top_parent"), place.alias("top_place")))

    def joined(table: DataFrame) -> DataFrame:
        """``table`` with the run above its source in place of a missing one."""
        return (table.join(sources, F.col("source").eqNullSafe(F.col("of")))
                .withColumns({"place": F.when(F.col("parent").isNull(), F.col("top_place")).otherwise(F.col("place")),
                              "parent": F.coalesce("parent", "top_parent")}))

    columns = ["id", "members", "parent", "place"]
    parts = [part for part in (runs and joined(runs), top_runs) if part is not None]
    if parts:
        all_runs = parts[0].select(*columns)
        for part in parts[1:]:
            all_runs = all_runs.union(part.select(*columns))
    else:
        all_runs = docs.sparkSession.createDataFrame([], "id string, members binary, parent string, place int")
    linked = joined(leaves.select("doc_id", "source", "digest", "found", *_above(of_source, 1)))
    return DigestTree(linked.select("doc_id", "source", "digest", "found", "parent", "place", "subroot"),
                      stored(all_runs), sources, root and root["digest"])


def _beside(place: str) -> str:
    """SQL for the digests of run ``r`` but the one at ``place``."""
    return f"concat({_before(place)}, {_after(place)})"


def _before(place: str) -> str:
    return f"substring(r.members, 1, 32 * {place})"


def _after(place: str) -> str:
    return f"substring(r.members, 32 * {place} + 33)"


def _folded(digest: str, place: str) -> str:
    """SQL for the digest of run ``r`` with ``digest`` at ``place``."""
    return f"unhex(sha2(lower(hex(concat({_before(place)}, {digest}, {_after(place)}))), 256))"


#: The leaves of a run climb together, as the digests above their run are the same for all of them.
_CLIMB = f"""
WITH RECURSIVE climb(doc_ids, places, folded, subroot, members, beside, parent, place) AS (
  SELECT l.doc_ids, l.places,
         if(r.id IS NULL, l.found, transform(arrays_zip(l.places, l.found), x -> {_folded("x.found", "x.places")})),
         l.subroot, coalesce(r.members, l.alone), X'', r.parent, r.place
  FROM {{leaves}} l LEFT JOIN {{runs}} r ON l.parent = r.id
  UNION ALL
  SELECT c.doc_ids, c.places, transform(c.folded, x -> {_folded("x", "c.place")}), c.subroot, c.members,
         concat(c.beside, {_beside("c.place")}), r.parent, r.place
  FROM climb c JOIN {{runs}} r ON c.parent = r.id
)
SELECT inline(arrays_zip(doc_ids, places, folded)), subroot, members, beside
FROM (SELECT * FROM climb LIMIT ALL) WHERE parent IS NULL
"""


def proofs(tree: DigestTree) -> DataFrame:
    """Climb from every leaf to the root.

    One row per document: ``leaf``, ``subroot`` (its source's digest), ``root``, ``proof_sha256`` (over the digests
    beside its path, from the leaf up), ``folded_root`` (the root that the copy's digest leads to with them) and
    ``verified``, whether that is the root.
    """
    def listed(name: str) -> Column:
        return F.transform("leaves", lambda x: x[name])

    # A source's only document is its source's digest, and may share a run with other sources' digests.
    alone = F.col("digest") == F.col("subroot")
    leaves = (tree.leaves.groupBy("parent", F.when(~alone, F.unhex("subroot")).alias("subroot"))
              .agg(F.collect_list(F.struct("doc_id", F.coalesce("place", F.lit(0)).alias("place"),
                                           F.unhex("found").alias("found"), F.unhex("digest").alias("digest"))).alias("leaves"))
              .select("parent", "subroot", listed("doc_id").alias("doc_ids"), listed("place").alias("places"),
                      listed("found").alias("found"), F.when(F.col("parent").isNull(), listed("digest")[0]).alias("alone")))
    climbed = tree.leaves.sparkSession.sql(_CLIMB, leaves=leaves, runs=tree.runs)
    text = "lower(hex({}))".format
    leaf = text("substring(members, 32 * places + 1, 32)")
    others = "concat(substring(members, 1, 32 * places), substring(members, 32 * places + 33), beside)"
    return (climbed.selectExpr("doc_ids AS doc_id", f"{leaf} AS leaf", f"coalesce({text('subroot')}, {leaf}) AS subroot",
                               f"sha2({text(others)}, 256) AS proof_sha256", f"{text('folded')} AS folded_root")
            .select("doc_id", "leaf", "subroot", F.lit(tree.root).alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.lit(tree.root)).alias("verified")))
