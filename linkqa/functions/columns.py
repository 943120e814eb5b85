"""Column expressions: labels, keyed splits, text comparison, dates.

Every function returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_label(score: str | Column) -> Column:
    """``floor(1 - score)`` as a double; a NULL score gives 0.

    Score 0 (identical parcel numbers) gives 1, any partial or total mismatch
    gives 0.  Out-of-range scores give labels outside {0, 1} (1.5 gives -1),
    which training rejects.
    """
    return F.coalesce(F.floor(F.lit(1.0) - col(score)).cast("double"), F.lit(0.0))


def complement_label(score: str | Column) -> Column:
    """``1 - score``: a valid class only for decisive scores (exactly 0 or 1)."""
    return (F.lit(1.0) - col(score)).cast("double")


def is_decisive(score: str | Column) -> Column:
    """True when the score is a clean match (0) or a clean mismatch (1)."""
    c = col(score)
    return (c == 0.0) | (c == 1.0)


def split_threshold(fraction: float) -> str:
    """The 8-hex-digit bound below which a key falls into the first side."""
    return format(min(math.ceil(fraction * 2**32), 2**32 - 1), "08x")


def keyed_train(key: str | Column, fraction: float = 0.6, seed: int = 11) -> Column:
    """True for keys on the training side of a keyed split.

    The first 8 hex digits of ``md5('<seed>:<key>')`` are compared with the bound
    for ``fraction``.  The rule depends only on the key, so every version of a
    pair falls on the same side, whatever the partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.substring(digest, 1, 8) < F.lit(split_threshold(fraction))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def normalized_text(c: str | Column) -> Column:
    """Upper case, runs of white space collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.upper(col(c)), r"\s+", " "))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "[^0-9]", "")


def lev_ratio(a: str | Column, b: str | Column) -> Column:
    """Levenshtein distance over the longer length, in code points.

    0 when both are empty, NULL when either is NULL; always within [0, 1].
    """
    a, b = col(a), col(b)
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(longest == 0, F.lit(0.0)).otherwise(
            F.levenshtein(a, b).cast("double") / longest.cast("double")
        )
    )


def batch_date(batch_id: str | Column) -> Column:
    """The date of a load batch ``bYYYYMMDD``; NULL when the id has another form."""
    b = col(batch_id)
    digits = F.regexp_extract(b, r"^b([0-9]{8})$", 1)
    return F.when(
        digits != "", F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")))
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_date_of_millis(ms: str | Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(col(ms) / 86400000).cast("int"))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")
