"""First- and last-touch values per group, as one aggregate.

A window that takes first and last values over a whole partition and then de-duplicates would
move every row through one sort per group. ``min_by`` and ``max_by`` over an ordering struct give
the same values and aggregate partially before the shuffle, so a very large group (a crawler's
session, say) is reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordering_key(non_null: Sequence[str], nullable: Sequence[str]) -> Column:
    """Struct that sorts ascending by the given columns, NULLs of ``nullable`` columns last."""
    fields = [F.col(c).alias(f"k{i}") for i, c in enumerate(non_null)]
    for j, c in enumerate(nullable):
        fields.append(F.col(c).isNull().alias(f"n{j}"))
        fields.append(F.col(c).alias(f"v{j}"))
    return F.struct(*fields)


def ordering_fields(non_null: Sequence[str], nullable: Sequence[str]) -> dict[str, str]:
    """Where the struct of ``ordering_key`` holds each of its columns."""
    return {c: f"k{i}" for i, c in enumerate(non_null)} | {c: f"v{j}" for j, c in enumerate(nullable)}


def first_last(df: DataFrame, group_cols: Sequence[str], order: Column, first: dict[str, str], last: dict[str, str],
               extra: Sequence[Column] = (), held: Mapping[str, str] | None = None) -> DataFrame:
    """Per group: ``first`` columns from the lowest-ordered row, ``last`` from the highest.

    ``first`` and ``last`` map output names to input columns. NULL values are taken as they are. Give
    ``held`` (see ``ordering_fields``) if ``order`` holds all of these columns, which are then shuffled once
    instead of twice.
    """
    if held is None:
        first_s, last_s = (F.struct(*[F.col(src).alias(src) for src in dict.fromkeys(side.values())]) for side in (first, last))
        edges, held = (F.min_by(first_s, order), F.max_by(last_s, order)), {src: src for src in (*first.values(), *last.values())}
    else:
        edges = F.min(order), F.max(order)
    agg = df.groupBy(*group_cols).agg(edges[0].alias("_first"), edges[1].alias("_last"), *extra)
    extra_names = [c for c in agg.columns if c not in set(group_cols) | {"_first", "_last"}]
    taken = [F.col(edge)[held[src]].alias(out) for edge, side in (("_first", first), ("_last", last)) for out, src in side.items()]
    return agg.select(*group_cols, *taken, *extra_names)
