"""Column expressions shared by every layer.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a missing native id when hashing a surrogate key, so that
# NULL ids still get a key (one per platform) instead of a NULL key.
NULL_KEY_SENTINEL = "__null__"

# Report placeholder for a missing caption.
MISSING_TEXT = "—"
ELLIPSIS = "…"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- JSON payloads -------------------------------------------------------

def parse_payload(c: str | Column = "raw_payload") -> Column:
    """JSON text to a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(col_(c))


def json_string(v: Column, path: str) -> Column:
    """String at ``path``; JSON numbers print as plain digits, JSON null is NULL."""
    return F.try_variant_get(v, f"$.{path}", "string")


def json_long(v: Column, path: str) -> Column:
    """Integer at ``path``; numeric strings such as ``"42"`` are accepted."""
    return F.try_variant_get(v, f"$.{path}", "bigint")


def json_bool(v: Column, path: str) -> Column:
    return F.try_variant_get(v, f"$.{path}", "boolean")


def json_raw(v: Column, path: str) -> Column:
    """The JSON text of the value at ``path`` (``0`` and ``"0"`` stay distinct)."""
    return F.to_json(F.try_variant_get(v, f"$.{path}", "variant"))


def usable_id(v: Column, path: str) -> Column:
    """Native id at ``path`` as a string, or NULL when it is missing, JSON null,
    the empty string or the number 0 (the string ``"0"`` is a valid id)."""
    raw = json_raw(v, path)
    bad = raw.isNull() | raw.isin("null", '""', "0")
    return F.when(~bad, json_string(v, path))


# --- keys and time -------------------------------------------------------

def surrogate_key(platform: str | Column, native_id: str | Column) -> Column:
    """Lower-case hex MD5 of ``platform-id``; a NULL id hashes as a sentinel."""
    return F.md5(F.concat(col_(platform), F.lit("-"), F.coalesce(col_(native_id), F.lit(NULL_KEY_SENTINEL))))


def ntz(text: str) -> Column:
    """A zone-less timestamp literal, e.g. ``ntz("2025-07-12 00:00:00")``."""
    return F.lit(text).cast("timestamp_ntz")


# Largest epoch second still inside year 9999; larger values are treated as missing.
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_to_ntz(seconds: str | Column) -> Column:
    """Epoch seconds to a UTC wall-clock timestamp, independent of the session
    zone; NULL for values outside years 0001-9999."""
    s = col_(seconds)
    in_range = F.abs(s) <= MAX_EPOCH_SECONDS
    return F.when(in_range, F.timestamp_add("SECOND", s, ntz("1970-01-01 00:00:00")))


# --- sentiment buckets ---------------------------------------------------

LABEL_BOUND = 0.2
STRONG_BOUND = 0.6


def sentiment_label(score: str | Column) -> Column:
    """``positive`` above 0.2, ``negative`` below -0.2, else ``neutral``."""
    s = col_(score)
    return (F.when(s > LABEL_BOUND, "positive").when(s < -LABEL_BOUND, "negative").otherwise("neutral"))


def sentiment_strength(score: str | Column) -> Column:
    """``strong`` when |s| >= 0.6, ``moderate`` when |s| >= 0.2, else ``weak``."""
    a = F.abs(col_(score))
    return F.when(a >= STRONG_BOUND, "strong").when(a >= LABEL_BOUND, "moderate").otherwise("weak")


# --- text previews -------------------------------------------------------

def preview_always_ellipsis(text: str | Column, n: int) -> Column:
    """First ``n`` code points followed by an ellipsis; a dash when missing."""
    t = col_(text)
    return F.when(t.isNull(), F.lit(MISSING_TEXT)).otherwise(F.concat(F.substring(t, 1, n), F.lit(ELLIPSIS)))


def preview_if_longer(text: str | Column, n: int) -> Column:
    """Cut to ``n`` code points plus an ellipsis only when longer; a dash when missing."""
    t = col_(text)
    return (F.when(t.isNull(), F.lit(MISSING_TEXT))
            .when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit(ELLIPSIS)))
            .otherwise(t))


def preview_one_line(text: str | Column, n: int) -> Column:
    """First ``n`` code points with line feeds as spaces; a dash when missing."""
    t = col_(text)
    return F.when(t.isNull(), F.lit(MISSING_TEXT)).otherwise(F.translate(F.substring(t, 1, n), "\n", " "))


# --- arithmetic ----------------------------------------------------------

def pct_2dp(count: str | Column, total: str | Column) -> Column:
    """100 * count / total rounded half-up to 2 places in exact decimal
    arithmetic; NULL when total is 0 or NULL."""
    exact = F.try_divide(col_(count).cast("decimal(20,0)") * F.lit(100), col_(total).cast("decimal(20,0)"))
    return F.round(exact, 2).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
