"""Reference-based filters: keep rows whose parent exists, find those whose does not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_referenced(child: DataFrame, parent: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Child rows whose (non-NULL) key equals a key of ``parent``; NULL never matches.

    A left semi-join on the key columns only: adaptive execution broadcasts the
    parent's keys when they turn out small and otherwise sort-merges, splitting
    skewed child keys."""
    on = [on] if isinstance(on, str) else list(on)
    return child.join(parent.select(*on), on=on, how="left_semi")


def unreferenced(
    child: DataFrame, parent: DataFrame, on: str | Sequence[str], include_null: bool = False
) -> DataFrame:
    """Child rows whose key matches no parent key.

    With ``include_null`` a row with a NULL key part counts as unmatched (an orphan
    without a reference); otherwise such rows are ignored. Rows with a NULL key can
    never match, so they bypass the anti-join: were a third of all rows without a
    key, they would otherwise all hash into one shuffle partition."""
    on = [on] if isinstance(on, str) else list(on)
    has_null = F.expr(" OR ".join(f"`{c}` IS NULL" for c in on))
    keyed = child.where(~has_null)
    orphans = keyed.join(parent.select(*on), on=on, how="left_anti").select(*child.columns)
    if include_null:
        return orphans.unionByName(child.where(has_null))
    return orphans
