"""Text normalisation shared by the Markdown link audit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(col: Column) -> Column:
    """Anchor slug: one leading '#' dropped, umlauts and sharp s folded, lower-cased,
    other characters turned into single hyphens, hyphens trimmed at both ends."""
    s = F.regexp_replace(col, "^#", "")
    s = F.replace(F.translate(s, "ÄÖÜ", "aou"), F.lit("ẞ"), F.lit("ss"))
    s = F.lower(s)
    s = F.translate(F.replace(s, F.lit("ß"), F.lit("ss")), "üöä", "uoa")
    s = F.regexp_replace(F.regexp_replace(s, "[^a-z0-9]", "-"), "-+", "-")
    return F.regexp_replace(s, "^-|-$", "")
