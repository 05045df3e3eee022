"""Date plausibility cleansing shared by the fact operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.rules import DEFAULT_RULES, Rules


def plausible(col: Column, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> Column:
    """True inside ``[plausible_from, as_of + 1 year]``; NULL for a NULL date."""
    hi = F.add_months(F.lit(as_of), rules.plausible_months_ahead)
    return (col >= F.lit(rules.plausible_from)) & (col <= hi)


def cleaned(col: Column, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> Column:
    """The date, or NULL when it is implausible."""
    return F.when(plausible(col, as_of, rules), col)


def date_key(col: Column, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> Column:
    """``yyyyMMdd`` as int; the faulty key for implausible dates; NULL for NULL."""
    return (F.when(col.isNull(), F.lit(None).cast("int"))
            .when(plausible(col, as_of, rules), F.date_format(col, "yyyyMMdd").cast("int"))
            .otherwise(F.lit(rules.faulty_date_key)))


def faulty(col: Column, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> Column:
    """1 for a non-NULL implausible date, else 0 (NULL dates are not faulty)."""
    return F.when(col.isNotNull() & ~plausible(col, as_of, rules), F.lit(1)).otherwise(F.lit(0))


def clean_dates(df, cols: dict[str, str], as_of: dt.date, rules: Rules = DEFAULT_RULES):
    """Cleanse several date columns at once.

    ``cols`` maps each date column to the prefix of its derived columns: the
    column itself becomes NULL when implausible, ``<prefix>_key`` holds its
    ``yyyyMMdd`` key (19000101 when implausible) and ``<prefix>_fehlerhaft`` its
    fault flag (NULL dates are not faulty).
    """
    derived = {}
    for col, prefix in cols.items():
        c = F.col(col)
        derived[f"{prefix}_key"] = date_key(c, as_of, rules)
        derived[f"{prefix}_fehlerhaft"] = faulty(c, as_of, rules)
    out = df.withColumns(derived)
    return out.withColumns({col: cleaned(F.col(col), as_of, rules) for col in cols})
