"""Credential redaction and markup escaping of log text, as chained regex rewrites.

The rewrites run in a fixed order over the whole line, left to right, and
never cross lines. Redaction comes before escaping, because escaping would turn
the quotes the value patterns rely on into entities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end an unquoted secret value.
_STOP = r"""\s;,")"""

# Ordered (pattern, replacement) rewrites: keyword assignments, credential file
# variables, URL passwords, bearer tokens, JWTs, AWS keys, Slack tokens, GitHub
# tokens, private-key headers. A single-quoted value that holds no stop
# character extends through any text after its closing quote, as the longest
# match would. Names and URL schemes are tried from the start of a run of their
# characters only, so that time grows with the length of a long run, not its square.
REDACTIONS: tuple[tuple[str, str], ...] = (
    (r"(?<![A-Za-z0-9_.-])([A-Za-z0-9_.-]*(?i:password|passwd|secret|token|api[-_]?key))\s*[:=]\s*"
     rf"""('[^'{_STOP}]*'[^{_STOP}]*|'[^']*'|"[^"]*"|[^{_STOP}]*)""",
     "$1=[REDACTED]"),
    (r"(PGPASSFILE|PGSERVICEFILE|PGSSLKEY)\s*=\s*\S+", "$1=[REDACTED-PATH]"),
    (r"(?<![A-Za-z0-9+.-])([0-9+.-]*[A-Za-z][A-Za-z0-9+.-]*://[^:/?#\s@]+):[^@\s]+@", "$1:[REDACTED]@"),
    (r"((?i:bearer)\s+)[A-Za-z0-9._~+/=-]{8,}", "$1[REDACTED]"),
    (r"eyJ[A-Za-z0-9_-]{6,}\.[A-Za-z0-9._-]{10,}", "[REDACTED-JWT]"),
    (r"AKIA[0-9A-Z]{16}", "[REDACTED-AWS-KEY]"),
    (r"xox[abprs]-[A-Za-z0-9-]{10,}", "[REDACTED-SLACK-TOKEN]"),
    (r"gh[pousr]_[A-Za-z0-9]{20,}", "[REDACTED-GH-TOKEN]"),
    (r"-----BEGIN[^-]*PRIVATE KEY-----", "[REDACTED-PRIVATE-KEY-BEGIN]"),
)

# IPv4 addresses keep their first two octets.
IPV4 = (r"\b([0-9]{1,3})\.([0-9]{1,3})\.[0-9]{1,3}\.[0-9]{1,3}\b", "$1.$2.x.x")

# Markup characters and their entities, ampersand first.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))


def redact(col: Column, mask_ips: bool = False, escape: bool = True) -> Column:
    """The text with credentials removed, optionally IPs masked, then markup escaped; NULL stays NULL."""
    out = col
    for pattern, repl in REDACTIONS:
        out = F.regexp_replace(out, pattern, repl)
    if mask_ips:
        out = F.regexp_replace(out, *IPV4)
    if escape:
        for ch, entity in ESCAPES:
            out = F.replace(out, F.lit(ch), F.lit(entity))
    return out
