"""Text helpers over string Columns, all built from Spark's JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_snippet(c) -> Column:
    """Plain text from a highlighted search excerpt.

    In order: drop highlight tag pairs (any ``.mark..em.`` or ``./em../mark.``, dots being any
    character); turn ``&hellip;&nbsp;`` into a space; turn every character outside ASCII letters,
    the six characters between ``Z`` and ``a``, digits, space and ``. , ? ! ; & < >`` into a space;
    drop parentheses and square brackets; collapse runs of spaces and trim.
    """
    out = F.regexp_replace(_c(c), r".mark..em.|./em../mark.", "")
    out = F.regexp_replace(out, "&hellip;&nbsp;", " ")
    out = F.regexp_replace(out, r"[^A-z0-9 .,?!;&<>]", " ")
    out = F.regexp_replace(out, r"[()\[\]]", "")
    return F.trim(F.regexp_replace(out, " +", " "))


def parent_id(c) -> Column:
    """Docket id of a comment or document id: the id without its final ``-digits``."""
    return F.regexp_replace(_c(c), r"-[0-9]+$", "")


def detect_ci(c, pattern: str) -> Column:
    """Case-insensitive regex test (null stays null)."""
    return _c(c).rlike("(?iu)" + pattern)


def extract_ci(c, pattern: str) -> Column:
    """First case-insensitive match of ``pattern``, or null when there is none."""
    return F.regexp_substr(_c(c), F.lit("(?iu)" + pattern))


def replace_first(c, pattern: str, replacement: str, ignore_case: bool = False) -> Column:
    """Replace only the first match of ``pattern``.

    ``replacement`` may refer to the pattern's own groups as ``$1``, ``$2``...; they are shifted
    past the leading group this function adds.
    """
    flags = "(?s" + ("iu" if ignore_case else "") + ")"
    shifted = _shift_groups(replacement)
    return F.regexp_replace(_c(c), flags + "^(.*?)(?:" + pattern + ")", "$1" + shifted)


def _shift_groups(replacement: str) -> str:
    out, i = [], 0
    while i < len(replacement):
        ch = replacement[i]
        if ch == "\\" and i + 1 < len(replacement):
            out.append(replacement[i : i + 2])
            i += 2
            continue
        if ch == "$" and i + 1 < len(replacement) and replacement[i + 1].isdigit():
            j = i + 1
            while j < len(replacement) and replacement[j].isdigit():
                j += 1
            out.append("$" + str(int(replacement[i + 1 : j]) + 1))
            i = j
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def remove_ci(c, pattern: str, every: bool = True) -> Column:
    """Remove every (or only the first) case-insensitive match."""
    if every:
        return F.regexp_replace(_c(c), "(?iu)" + pattern, "")
    return replace_first(c, pattern, "", ignore_case=True)


def split_ci(c, pattern: str) -> Column:
    """Split on a case-insensitive pattern, keeping trailing empty pieces."""
    return F.split(_c(c), "(?iu)" + pattern, -1)


def contains_ci(text, part) -> Column:
    """Literal containment, ignoring case (simple lower-casing)."""
    return F.lower(_c(text)).contains(F.lower(_c(part)))


def recode_chain(c, rules) -> Column:
    """Ordered first-match rewrites; each rule sees the output of the previous one.

    ``rules`` is a sequence of ``(pattern, replacement)`` pairs (case-sensitive regexes).
    """
    out = _c(c)
    for pattern, replacement in rules:
        out = replace_first(out, pattern, replacement)
    return out


def display_case(c, short: int = 10) -> Column:
    """Upper-case names shorter than ``short`` characters; keep longer ones."""
    col = _c(c)
    return F.when(F.length(col) < short, F.upper(col)).otherwise(col)


def title_case(c) -> Column:
    """Capitalize each space-separated word."""
    return F.initcap(_c(c))


def pad_number(c, width: int = 2) -> Column:
    """Zero-pad an integer to at least ``width`` digits without ever truncating it."""
    text = _c(c).cast("bigint").cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def format_count(c) -> Column:
    """Whole number with comma thousands separators: 11315 -> '11,315'."""
    return F.format_number(_c(c).cast("bigint"), 0)


def format_percent(numerator, denominator, accuracy: float = 0.1) -> Column:
    """Percent text rounded half to even to ``accuracy`` (1, 0.1 or 0.01): '39.2%'.

    Null when the denominator is 0 or null.
    """
    digits = {1: 0, 1.0: 0, 0.1: 1, 0.01: 2}.get(accuracy)
    if digits is None:
        raise ValueError("accuracy must be 1, 0.1 or 0.01")
    value = F.bround(F.try_divide(100.0 * _c(numerator), _c(denominator)), digits)
    text = F.format_string(f"%.{digits}f", value)
    return F.when(value.isNotNull(), F.concat(text, F.lit("%")))


def normalize_space(c) -> Column:
    """Lower-case, collapse runs of white space to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(_c(c)), r"\s+", " "))


def word_count(c) -> Column:
    """Tokens (maximal runs of non-white-space) that hold at least one letter or digit.

    Null text counts 0. Any script counts: the test is Unicode letter or number.
    """
    tokens = F.split(F.trim(F.regexp_replace(_c(c), r"(?U)\s+", " ")), " ")
    words = F.filter(tokens, lambda t: t.rlike(r"[\p{L}\p{N}]"))
    return F.coalesce(F.size(words), F.lit(0)).cast("bigint")


def date_prefix(c) -> Column:
    """Date in the first ten characters (``YYYY-MM-DD``) of a text value; null if invalid."""
    head = F.substring(_c(c), 1, 10)
    parsed = F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(F.length(head) == 10, parsed)


def year_label(date_col) -> Column:
    """A backtick and the two-digit year: 2005-03-01 -> '`05'."""
    return F.concat(F.lit("`"), F.date_format(_c(date_col), "yy"))


def log_plus_one(c) -> Column:
    return F.log1p(_c(c).cast("double"))


def percent_text(share, accuracy: float = 1, missing: str | None = None) -> Column:
    """A share (0-1) as percent text rounded half to even, optionally ``missing`` for null."""
    digits = {1: 0, 1.0: 0, 0.1: 1, 0.01: 2}[accuracy]
    value = F.bround(100.0 * _c(share), digits)
    text = F.concat(F.format_string(f"%.{digits}f", value), F.lit("%"))
    text = F.when(value.isNotNull(), text)
    return text if missing is None else F.coalesce(text, F.lit(missing))
