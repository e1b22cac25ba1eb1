"""One reject table for either export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank import schemas as S
from cinerank.sources.catalog import rejected_movies
from cinerank.sources.ratings import rejected_ratings


def rejected_rows(lines: DataFrame, dataset: str, quoting: str = S.STANDARD) -> DataFrame:
    """``dataset, file, offset, line, reason`` for the rejected lines of ``dataset``.

    ``dataset`` is ``ratings`` or ``movies``; ``quoting`` applies to the
    catalog. Reasons are the first failed check, in the order the export's
    reader applies them.
    """
    if dataset == S.RATINGS:
        rejected = rejected_ratings(lines)
    elif dataset == S.MOVIES:
        rejected = rejected_movies(lines, quoting)
    else:
        raise ValueError(f"dataset must be {S.RATINGS!r} or {S.MOVIES!r}, got {dataset!r}")
    return rejected.select(F.lit(dataset).alias("dataset"), "*")
