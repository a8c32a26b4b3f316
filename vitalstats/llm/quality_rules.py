"""Quality rules: repeated text, symbols, and distance from ordinary prose.

A document's histograms of character classes and of very common words are
compared with the profile of each known language by Jensen-Shannon distance
(0: equal, 1: nothing in common). A document far from every language is not
prose: word lists, tables, shouting, symbol noise. Short texts have no stable
histogram, so each comparison needs a minimum length. Letters of scripts without
case count as lower-case ones, and texts mostly in them are not compared by words.

Everything is built-in SQL functions on the document's own row: no shuffle,
no Python, no limit on the length of a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.common_words import COMMON_WORDS
from vitalstats.llm.frames import SPACE, WORD, packed, unpacked

# The word at rank r of a language has about TOP_WORD_SHARE / r ** FALL of all words.
TOP_WORD_SHARE, FALL = 0.062, 0.83
# First and last ranks of the groups of common words that share a place of the histogram:
# a short text holds too few of each single word to compare them one by one.
RANKS = [(1, 3), (4, 10), (11, 200)]
# Usual shares of lower-case letters, upper-case letters, white space, punctuation
# and other characters in edited prose of these languages. Digits are left out of
# the histogram: a phone number or a key does not make a text less of a text.
CLASS_SHARES = [0.799, 0.025, 0.156, 0.018, 0.002]

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Shortest text, in characters and in words, whose histograms are compared.
MIN_CHARS_FOR_CLASSES = 250
MIN_WORDS_FOR_COMMON = 40
MAX_CLASS_DISTANCE = 0.17
# A text without any common word is at 0.44 or more from every language.
MAX_COMMON_DISTANCE = 0.4


def _distance(histogram: str, reference: str) -> str:
    """SQL for the Jensen-Shannon distance (base 2) of two arrays that each sum to 1."""
    return f"""sqrt(greatest(0D, aggregate(zip_with({histogram}, {reference}, (p, q) ->
        if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)),
        0D, (total, x) -> total + x) / 2))"""


def _array(values: list) -> str:
    return f"array({', '.join(repr(v) if isinstance(v, str) else f'{v:.6f}D' for v in values)})"


def _profile(language: str) -> str:
    """SQL for a language: its common words by group of ranks, and the groups' shares, then that of all other words."""
    groups = [COMMON_WORDS[language][first - 1:last] for first, last in RANKS]
    shares = [sum(TOP_WORD_SHARE / (first + k)**FALL for k in range(len(words)))
              for (first, _), words in zip(RANKS, groups, strict=True)]
    return (f"struct('{language}' as language, array({', '.join(map(_array, groups))}) as groups, "
            f"{_array([*shares, 1 - sum(shares)])} as shares)")


def assess(docs: DataFrame, text: str = "text", into: str = "quality", *,
           max_class_distance: float = MAX_CLASS_DISTANCE,
           max_common_distance: float = MAX_COMMON_DISTANCE) -> DataFrame:
    """``docs`` with a struct column ``into`` of measures and the verdict ``kept``.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, class_distance, common_distance (null if not compared),
    language (the nearest one, null likewise) and kept. A null text
    counts as empty and fails. A column named ``into`` is replaced; all others
    and all rows stay, repeated ones too.
    """
    df = packed(docs, text=F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    vocabulary = sorted({w for words in COMMON_WORDS.values() for w in words})
    letters = F.regexp_replace("text", r"\p{Ll}+", "")
    df = df.select(
        "row", "text", letters.alias("rest"), F.char_length("text").alias("chars"),
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.expr(r"filter(split(text, '\n', -1), x -> x rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.expr(rf"""sort_array(filter(regexp_extract_all(lower(text), '\\p{{L}}+', 0),
                                      w -> w in ({', '.join(map(repr, vocabulary))})))""").alias("common"))
    df = df.select(
        "*", F.size("words").alias("n_words"),
        F.char_length(F.regexp_replace("text", SPACE, "")).alias("word_chars"),
        F.regexp_count("rest", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.char_length("rest").alias("no_lower"),
        *[F.regexp_count("rest", F.lit(p)).alias(n) for n, p in (
            ("upper", r"\p{Lu}"), ("caseless", r"[\p{Lo}\p{Lm}\p{M}]"), ("digit", r"\p{Nd}"), ("mark", r"""[.,;:!?'"()-]"""))],
        # One hash for each window of five words.
        F.expr(f"""transform(slice(words, 1, greatest(size(words) - {WINDOW - 1}, 0)), (w, i) ->
            xxhash64(w, {', '.join(f'words[i + {k}]' for k in range(1, WINDOW))}))""").alias("windows"))
    df = df.withColumn("repeats", F.expr("""
        array_sort(transform(if(size(array_distinct(windows)) = size(windows), slice(windows, 1, 0), windows),
                             (h, i) -> struct(h, i)))"""))
    df = df.withColumn("starts", F.expr("""
        array_sort(transform(filter(repeats, (x, k) ->
            coalesce(x.h = get(repeats, k - 1).h, false) or coalesce(x.h = get(repeats, k + 1).h, false)),
            x -> x.i))"""))
    df = df.withColumn("n_repeat_words", F.expr(f"""
        aggregate(transform(starts, (s, k) -> least({WINDOW}, coalesce(get(starts, k + 1) - s, {WINDOW}))),
                  0L, (total, n) -> total + n)"""))
    df = df.select("row", "chars", "n_words", "word_chars", "n_symbols", "n_repeat_words",
                   "no_lower", "upper", "caseless", "digit", "mark", "common",
                   (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                   F.array_distinct("common").alias("different"))
    # How often each different common word occurs: equal ones stand together.
    df = df.withColumn("firsts", F.expr("transform(different, w -> array_position(common, w))"))
    df = df.withColumn("uses", F.expr(
        "transform(firsts, (at, k) -> coalesce(get(firsts, k + 1), size(common) + 1) - at)"))
    df = df.withColumn("common_shares", F.expr(f"""
        transform(array({', '.join(map(_profile, COMMON_WORDS))}), x -> struct(x.language, x.shares,
            transform(x.groups, g -> aggregate(array_intersect(g, different), 0L, (total, w) ->
                total + get(uses, cast(array_position(different, w) as int) - 1)) / greatest(n_words, 1)) as own))"""))
    df = df.select(
        "*", F.expr("""transform(array(chars - no_lower + caseless, upper, chars - word_chars, mark,
            no_lower - caseless - upper - (chars - word_chars) - digit - mark), n -> n / greatest(chars - digit, 1))""")
        .alias("classes"),
        F.expr("""transform(common_shares, x -> struct(x.language, x.shares, concat(x.own, array(
            greatest(0D, 1 - aggregate(x.own, 0D, (total, p) -> total + p)))) as own))""").alias("languages"))
    df = df.select(
        "*",
        F.when(F.col("chars") - F.col("digit") >= MIN_CHARS_FOR_CLASSES,
               F.expr(_distance("classes", _array(CLASS_SHARES)))).alias("class_distance"),
        F.when((F.col("n_words") >= MIN_WORDS_FOR_COMMON) & (2 * F.col("caseless") <= F.col("word_chars")),
               F.expr(f"""array_min(transform(languages,
                   x -> struct({_distance('x.own', 'x.shares')} as distance, x.language)))""")).alias("nearest"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
        # Keeps a caller's filter on the verdict above this step: pushed further down,
        # it would repeat all of the steps below, each of them many times.
        F.monotonically_increasing_id().alias("position"))
    kept = (~F.col("base_failed") & (F.col("position") >= 0)
            & F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True))
            & F.coalesce(F.col("nearest.distance") <= max_common_distance, F.lit(True)))
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return unpacked(df, docs.columns, **{into: F.struct(
        *[F.col(c).cast("long").alias(c) for c in longs], "base_failed", "class_distance",
        F.col("nearest.distance").alias("common_distance"), F.col("nearest.language").alias("language"),
        kept.alias("kept"))})
