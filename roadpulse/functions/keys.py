"""Key comparison as the source database does it.

The database compares keys under a case-insensitive collation that also
ignores trailing spaces.  Every join, grouping and match on a key goes
through :func:`fold_key`, so one value decides what counts as "the same key".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(col: Column | str) -> Column:
    """Key as the collation sees it: trailing spaces removed, lower-cased.

    Leading spaces and accents still count.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def full_collation_key(col: Column | str) -> Column:
    """Key under the database's full collation, which also folds accents.

    Spark's ICU collation ``UNICODE_CI_AI_RTRIM`` ignores case, accents and
    trailing spaces; comparing collated strings keeps the work in the JVM.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UNICODE_CI_AI_RTRIM")
