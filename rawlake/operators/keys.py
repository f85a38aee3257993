"""Find the smallest sets of columns that identify a row.

Two rows that agree in some columns rule out every set of only these columns. So
a key needs a column from the rest, for every such pair; the smallest sets that
have one are the candidates. All candidates are tested in one pass over the
rows. Those that fail bring new pairs of rows, and with them better candidates,
until none fails. A part of the table finds most pairs first.

A row that no other equals in some columns is also unique in every larger set.
So the whole table is only searched for rows that meet in a few small sets, and
all candidates are tested on these rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlake.session import new_run_folder

# Pairs of rows that a failing set brings at most; more pairs save passes.
PAIRS = 32
# Rows, about, that are searched for pairs before all rows.
FIRST_ROWS = 5000
# Rows, about, whose groups tell how many rows meet in a set.
GROUPED_ROWS = 100_000


def _parts(columns) -> list[Column]:
    """What to hash of a tuple of values, so that NULL is a value like any other."""
    return [part for c in columns for part in (F.isnull(c), F.col(c))]


def _hash(columns) -> Column:
    """A 128-bit hash of a tuple of values."""
    values = _parts(columns)
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _hashed(rows: DataFrame, sets: list[frozenset], within: list[str]) -> DataFrame:
    """Each row's ``row_id`` with the ``number`` of each set and a 64-bit ``hash`` of its values."""
    hashes = F.array(*[F.xxhash64(*_parts([*within, *sorted(columns)])) for columns in sets])
    return rows.select("row_id", F.posexplode(hashes).alias("number", "hash"))


def differing_columns(rows: DataFrame, sets: list[frozenset], columns: list[str], within: list[str]) -> set[frozenset]:
    """For pairs of rows that agree in one of ``sets``: the columns in which they differ.

    Every set in which any two rows agree brings a pair at least. ``rows`` has
    a distinct ``row_id``.
    """
    hashes = F.array(*[_hash([*within, *sorted(columns_of)]) for columns_of in sets])
    met = (rows.select("row_id", F.posexplode(hashes).alias("number", "hash")).groupBy("number", "hash")
           .agg(F.min("row_id").alias("one"), F.max("row_id").alias("other")).where("one < other")
           .groupBy("number", F.pmod("hash.a", F.lit(PAIRS))).agg(F.min(F.struct("one", "other")).alias("pair"))
           .select("pair.*").distinct())
    values = F.struct(*columns)
    # A few pairs, at most PAIRS for each set, meet all rows.
    firsts = F.broadcast(met).join(rows.select(F.col("row_id").alias("one"), values.alias("a")), "one")
    pairs = F.broadcast(firsts).join(rows.select(F.col("row_id").alias("other"), values.alias("b")), "other")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), c) for c in columns]))
    return {frozenset(row.differ) for row in pairs.select(differ.alias("differ")).distinct().collect()}


def smallest_covers(groups: Iterable[frozenset]) -> set[frozenset]:
    """All smallest sets that have a member of every group."""
    covers = {frozenset()}
    for group in sorted(groups, key=len):
        kept = {cover for cover in covers if cover & group}
        grown = {cover | {member} for cover in covers - kept for member in group}
        covers = kept | {cover for cover in grown if not any(other <= cover for other in kept)}
    return covers


def common_parts(rows: DataFrame, count: int, sets: set[frozenset], within: list[str]) -> list[frozenset]:
    """Few sets, one of them in each of ``sets``, in which few rows meet.

    How many rows meet is estimated from a share of the groups; this decides
    only how much work the search has, not what it finds.
    """
    small = sorted({frozenset(part) for one in sets for size in (1, 2) for part in combinations(sorted(one), size)}, key=sorted)
    share = max(1, count // GROUPED_ROWS)
    groups = _hashed(rows, small, within).where(F.pmod("hash", F.lit(share)) == 0).groupBy("number", "hash").count()
    met = {small[row.number]: row.rows * share
           for row in groups.where("count > 1").groupBy("number").agg(F.sum("count").alias("rows")).collect()}
    costs = {one: 0 for one in sets} | {part: met.get(part, 0) for part in small}
    chosen, left = [], set(sets)
    while left:
        covered = {part: sum(part <= one for one in left) for part in costs}
        best = min((part for part in costs if covered[part]), key=lambda part: (count / covered[part] + costs[part], sorted(part)))
        chosen.append(best)
        left = {one for one in left if not best <= one}
    return chosen


def meeting_rows(rows: DataFrame, sets: list[frozenset], within: list[str]) -> DataFrame:
    """The rows that agree with another row in all columns of one of ``sets``."""
    group = Window.partitionBy("number", "hash").orderBy("row_id")
    met = (_hashed(rows, sets, within).withColumn("other", F.coalesce(F.lag("row_id").over(group), F.lead("row_id").over(group)))
           .where("other IS NOT NULL").select("row_id").distinct())
    return rows.join(met.hint("merge"), "row_id", "left_semi")


def minimal_keys(rows: DataFrame, columns, within=()) -> list[tuple[str, ...]]:
    """All smallest sets of ``columns`` that identify a row among those with equal ``within`` columns.

    Rows that are equal in all columns count as one. Returns each set's names in
    the order of ``columns``. Where no two rows meet, each single column is a
    key. Only results of the search, never rows, are gathered.
    """
    columns, within, spark = list(columns), list(within), rows.sparkSession
    path = new_run_folder(spark, "distinct-rows")
    rows.select(*within, *columns).distinct().withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups: set[frozenset] = set()

    def candidates() -> set[frozenset]:
        return smallest_covers(groups) - {frozenset()} or {frozenset([c]) for c in columns}

    def search(part: DataFrame, tested: set[frozenset]) -> bool:
        """Test the candidates that are not yet ``tested``; whether new pairs were found."""
        left = sorted(candidates() - tested, key=sorted)
        found = differing_columns(part, left, columns, within) if left else set()
        tested |= set(left)
        groups.update(found)
        return bool(found)

    count = rows.count()
    # The larger part is only worth its search if it is far from all rows.
    for size, least in ((FIRST_ROWS, 2), (FIRST_ROWS * 10, 4 * len(columns))):
        if (share := count // size) >= least:
            # Whole groups of each column's values, so that rows which agree stay together.
            chosen = [F.pmod(F.xxhash64(*_parts([*within, c])), F.lit(share)) == 0 for c in columns]
            path = new_run_folder(spark, "first-rows")
            rows.where(reduce(or_, chosen)).write.parquet(path)
            part, tested = spark.read.parquet(path), set()
            while search(part, tested):
                pass
    # All rows: those that meet in a part of a candidate are the only ones that can meet in the candidate.
    bases, paths, tested = [], [], set()
    while True:
        if new := {key for key in candidates() if not any(base <= key for base in bases)}:
            added = common_parts(rows, count, new, within)
            paths.append(new_run_folder(spark, "meeting-rows"))
            meeting_rows(rows, added, within).write.parquet(paths[-1])
            bases += added
        if not search(spark.read.parquet(*paths), tested):
            break
    return sorted((tuple(c for c in columns if c in key) for key in candidates()), key=lambda key: (len(key), key))
