"""Line-first cleaning: judge each line, drop those that fail, then judge what is left.

Every line with a word is checked by three rules. Lines that fail one are removed; a document
that loses more than ``max_lost`` of its characters in words is rejected, as is one whose whole
text is too short or too repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import WHITE, without_white, words_of

SYMBOLS = "#*$%&|<>"
#: Marks of a bullet, a heading and emphasis at the start of a line, and of the last two at its end.
MARKS_BEFORE = r"^\s*(?:[*+-]\s+)?(?:#{1,6}\s+)?(?:(\*{1,3})([^*\s](?:[^*]*[^*\s])?)\1)?"
MARKS_AFTER = r"(?:(\*{1,3})([^*\s](?:[^*]*[^*\s])?)\1([.,:;!?]?)|\s#+)\s*$"
#: Phrases of page furniture, matched in lower case.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "accept cookies",
    "uses cookies",
    "enable javascript",
    "javascript is disabled",
    "click here",
    "subscribe to our newsletter",
    "sign up for our",
    "follow us on",
    "lorem ipsum",
)
#: Labels of menu entries, matched in lower case.
MENU = (
    "home",
    "about",
    "about us",
    "contact",
    "contact us",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "search",
    "menu",
    "next",
    "previous",
    "back to top",
    "read more",
    "share",
    "print",
    "sitemap",
    "help",
    "faq",
)


@dataclass(frozen=True)
class LineRules:
    max_symbol_share: float = 0.1  # symbols and repeated marks among a line's characters
    max_boilerplate_words: int = 25  # longer lines may quote such a phrase
    max_lost: float = 0.5  # share of a document's characters in words
    min_words: int = 50
    max_repeat_share: float = 0.5  # words in repeated three-word windows


def bad_punctuation(line: Column, rules: LineRules) -> Column:
    """A line full of symbols, or without any letter or digit.

    Marks of headings, bullets and emphasis around the line's words are no symbols.
    """

    def full_of_symbols(part: Column) -> Column:
        chars = without_white(part)
        symbols = F.length(chars) - F.length(F.translate(chars, SYMBOLS, ""))
        return symbols > F.length(chars) * F.lit(rules.max_symbol_share)

    inner = F.regexp_replace(F.regexp_replace(line, MARKS_BEFORE, "$2"), MARKS_AFTER, "$2$3")
    # Few lines fail with their marks, and only those are searched for them.
    return (full_of_symbols(line) & full_of_symbols(inner)) | ~F.rlike(line, F.lit(r"[\p{L}\p{N}]"))


def is_navigation(line: Column) -> Column:
    """A menu: entries from the list of labels, alone or separated by bars, dots or arrows."""
    label = "(?:" + "|".join(MENU) + ")"
    return F.rlike(F.lower(line), F.lit(rf"^[\s|>»•·/-]*{label}(?:[\s]*[|>»•·/-]+[\s]*{label})*[\s|>»•·/-]*$"))


def is_boilerplate(line: Column, rules: LineRules) -> Column:
    """A short line with a phrase of page furniture."""
    return F.rlike(F.lower(line), F.lit("|".join(BOILERPLATE))) & (
        F.size(words_of(line)) <= F.lit(rules.max_boilerplate_words)
    )


def three_word_windows(words: Column) -> Column:
    """Hash and start of every three-word window, sorted by hash; none below three words.

    ``words`` should be a plain column: it is read once per window.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at")
        ),
    )
    return F.sort_array(windows)


def words_in_repeats(windows: Column) -> Column:
    """How many words lie in a window found at least twice, from windows sorted by hash."""
    repeated = F.filter(
        F.transform(
            windows,
            lambda w, i: F.when(
                (w["window"] == F.get(windows, i - 1)["window"]) | (w["window"] == F.get(windows, i + 1)["window"]),
                w["at"],
            ),
        ),
        lambda at: at.isNotNull(),
    )
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda at: F.array(at, at + 1, at + 2)))))


def judge_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``quality`` (the verdict) and ``order``.

    ``quality`` holds ``text`` (lines that pass, joined as before), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. A null text
    has no words, is rejected and stays null; empty texts are rejected; repeated rows are judged
    like any other, and columns besides ``text`` may have any name. Needs no shuffle: each row is
    judged alone.

    ``order`` numbers the rows. A filter that uses it stays above these steps; any other would be
    pushed down into them, where it repeats the work on a text's words for each of them.
    """

    def has_word(line: Column) -> Column:
        return F.rlike(line, F.lit(f"[^{WHITE}]"))

    def passes(line: Column) -> Column:
        failed = bad_punctuation(line, rules) | is_navigation(line) | is_boilerplate(line, rules)
        return ~has_word(line) | ~failed

    text = F.coalesce("row.text", F.lit(""))
    # Each step reads columns of the one before, so no array is built twice.
    split = documents.select(
        F.struct("*").alias("row"),
    ).select("row", words_of(text).alias("words"), F.split(text, "\n", -1).alias("lines"))
    parts = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        three_word_windows(F.col("words")).alias("windows"),
        F.filter("lines", has_word).alias("filled"),
        F.array_join(F.filter("lines", passes), "\n").alias("text"),
    )
    repeats = F.when(
        F.size(F.array_distinct(F.transform("windows", lambda w: w["window"]))) < F.size("windows"),
        words_in_repeats(F.col("windows")),
    ).otherwise(0)
    counted = parts.select(
        "row",
        F.when(F.col("row.text").isNotNull(), F.col("text")).alias("text"),
        "n_words",
        F.length(without_white(text)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        F.length(without_white(F.col("text"))).alias("left_chars"),
        F.monotonically_increasing_id().alias("order"),
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        F.col("n_repeat_words") > F.lit(rules.max_repeat_share) * F.col("n_words")
    )
    kept = ~base_failed & (F.col("left_chars") >= F.lit(1 - rules.max_lost) * F.col("word_chars"))
    return counted.select(
        "row",
        F.struct(
            "text",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            kept.alias("kept"),
        ).alias("quality"),
        "order",
    )


def clean_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with failing lines removed; same columns as ``documents``.

    A column ``n_chars``, if there is one, is counted anew.
    """
    new = {"text": F.col("quality.text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("quality.text").cast(documents.schema["n_chars"].dataType)
    kept = judge_documents(documents, rules).where("quality.kept and order >= 0")
    return kept.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
