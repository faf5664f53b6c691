"""Extract themes from YouTube video titles and tags.

Vocabulary extraction is language-agnostic. The vocabulary contains tags and title phrases used by several
creators, where phrases come from splitting titles between adjacent words that do not usually co-occur. Every
title is then matched against every phrase, with no limit on phrase length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from reachledger.functions.numeric import (
    MILLION,
    mean,
    pooled_mean,
    round_half_up,
    partial_mean_aggs,
)
from reachledger.functions.text import parse_tags
from reachledger.operators.keyed import attach, attach_salted, first_per_key
from reachledger.operators.measures import summarize
from reachledger.workspace import work_table

_MENTION_COLUMNS = ("video_id", "creator_handle", "view_count", "engagement_rate")

# A bigram is a collocation if it accounts for at least this share of either word's occurrences.
_COOCCURRENCE_SHARE = 0.6

# English articles, prepositions, conjunctions and similar words that carry no topical meaning.
STOP_WORDS = tuple(
    "a about after an and are at before by for from in is it of on or s the to with".split()
)

# Normalized text has no punctuation, so these sentinels cannot occur in it.
_BRAND, _CUT = "*", "|"


def _normalize_text(text: Column | str) -> Column:
    """Lowercase text, strip punctuation, emoji and HTML entities, and separate words with single spaces."""
    return trim(regexp_replace(lower(text), r"(?:&#?\w+;|[^\p{L}\p{M}\p{N}])++", " "))


def _pad_with_spaces(text: str) -> Column:
    return concat(lit(" "), text, lit(" "))


def _extract_tag_mentions(videos: DataFrame) -> DataFrame:
    tags = videos.withColumn("tag", explode(parse_tags()))
    return tags.select(
        _normalize_text("tag").alias("theme"),
        *_MENTION_COLUMNS,
        lit("tag").alias("place"),
    ).filter("theme != ''")


def _trim_stop_words(phrase: str, stop_words: Sequence[str]) -> Column:
    """Strip leading and trailing stop words. Return null if the phrase contains only stop words."""
    words = split(phrase, " ")
    positions = transform(
        words, lambda word, index: when(~word.isin(*stop_words), index + 1)
    )
    first = array_min(positions)
    last = array_max(positions)
    return array_join(F.slice(words, first, last - first + 1), " ")


def _extract_title_phrases(
    videos: DataFrame, min_creators: int, stop_words: Sequence[str]
) -> DataFrame:
    """Extract title phrases used by at least ``min_creators`` creators.

    A phrase must either follow the brand name, or have multiple words and appear in more than one distinct title.
    """
    masked_title = trim(
        coalesce(
            replace(
                _pad_with_spaces("title"), _pad_with_spaces("brand"), lit(f" {_BRAND} ")
            ),
            "title",
        )
    )
    words = (
        videos.filter("title != ''")
        .withColumn("words", split(masked_title, " "))
        .select(
            "video_id",
            "creator_handle",
            "words",
            posexplode("words").alias("position", "word"),
        )
        .withColumn("following", get("words", col("position") + 1))
        .drop("words")
    )
    bigrams = work_table(
        summarize(words, ["word", "following"], "row_count", "creator_count")
    )
    word_counts = bigrams.groupBy("word").agg(F.sum("row_count").alias("uses"))
    shared_bigrams = bigrams.filter(
        f"creator_count >= {min_creators} AND word != '{_BRAND}' AND following != '{_BRAND}'"
    )
    shared_bigrams = attach(
        attach(shared_bigrams, word_counts, ["word"]),
        word_counts.toDF("following", "following_uses"),
        ["following"],
    )
    collocations = shared_bigrams.filter(
        col("row_count") >= _COOCCURRENCE_SHARE * least("uses", "following_uses")
    )
    collocations = collocations.select("word", "following", lit(" ").alias("joint"))

    words_with_separators = attach_salted(words, collocations, ["word", "following"])
    token = struct(
        "position", concat("word", coalesce("joint", lit(_CUT))).alias("piece")
    )
    delimited_titles = words_with_separators.groupBy("video_id", "creator_handle").agg(
        array_join(sort_array(collect_list(token))["piece"], "").alias("cut")
    )
    phrases = (
        delimited_titles.select(
            "creator_handle",
            xxhash64("cut").alias("context"),
            split("cut", f"[{_CUT}]").alias("phrases"),
        )
        .select("*", posexplode("phrases").alias("position", "theme"))
        .withColumn("branded", get("phrases", col("position") - 1) == _BRAND)
        .withColumn("trimmed", _trim_stop_words("theme", stop_words))
        .filter("trimmed IS NOT NULL")
        # Keep stop words in product names, such as "vitamin a".
        .withColumn("theme", expr("if(branded, theme, trimmed)"))
        .filter(
            ~col("theme").isin("", _BRAND)
            & (col("branded") | col("theme").contains(" "))
        )
    )
    is_informative = expr("bool_or(branded) OR min(context) != max(context) AS telling")
    phrase_stats = summarize(phrases, ["theme"], "creator_count", is_informative)
    return phrase_stats.filter(
        col("telling") & (col("creator_count") >= min_creators)
    ).select("theme")


def _extract_title_mentions(videos: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extract title n-grams that match a theme's first word and length, flagging those that follow the brand name."""
    theme_lengths = vocabulary.select(
        substring_index("theme", " ", 1).alias("word"), size(split("theme", " "))
    )
    theme_lengths = (
        theme_lengths.toDF("word", "length")
        .groupBy("word")
        .agg(collect_set("length").alias("lengths"))
    )
    tokenized = videos.filter("title != ''").withColumns(
        {"words": split("title", " "), "name": split("brand", " ")}
    )
    # Explode positions without the title to avoid duplicating a very long title for each of its words.
    offsets = attach_salted(
        tokenized.select("video_id", posexplode("words").alias("start", "word")),
        theme_lengths,
        ["word"],
    )
    offsets = offsets.filter("lengths IS NOT NULL").groupBy("video_id")
    offsets = offsets.agg(collect_list(struct("start", "lengths")).alias("starts"))
    follows_brand = "start >= array_size(name) AND slice(words, start + 1 - array_size(name), array_size(name)) = name"
    return (
        tokenized.join(offsets, "video_id")
        .select(*_MENTION_COLUMNS, "words", "name", inline("starts"))
        .withColumn("length", explode("lengths"))
        .filter("start + length <= size(words)")
        .selectExpr(
            "array_join(slice(words, start + 1, length), ' ') AS theme",
            *_MENTION_COLUMNS,
            f"if({follows_brand}, 'after_brand', 'title') AS place",
        )
    )


def _extract_video_themes(
    videos: DataFrame, min_creators: int, stop_words: Sequence[str]
) -> DataFrame:
    """Return one row per video and theme, with flags for where the video mentions it."""
    tag_mentions = _extract_tag_mentions(videos)
    shared_tags = summarize(tag_mentions, ["theme"], "creator_count").filter(
        col("creator_count") >= min_creators
    )
    candidates = _extract_title_phrases(videos, min_creators, stop_words).withColumn(
        "is_phrase", lit(True)
    )
    candidates = candidates.union(shared_tags.select("theme", lit(False)))
    vocabulary = work_table(
        candidates.groupBy("theme").agg(bool_or("is_phrase").alias("is_phrase"))
    )
    return (
        attach(
            tag_mentions.union(_extract_title_mentions(videos, vocabulary)),
            vocabulary,
            ["theme"],
            "inner",
        )
        .groupBy("theme", "is_phrase", *_MENTION_COLUMNS)
        .agg(
            expr("bool_or(place = 'tag') AS tagged"),
            expr("bool_or(place != 'tag') AS in_title"),
            expr("bool_or(place = 'after_brand') AS branded"),
        )
    )


def discover_themes(
    youtube: DataFrame,
    min_creators: int = 3,
    min_tagged_share: float = 0.1,
    min_branded_share: float = 0.2,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Aggregate video metrics for each tag or title phrase used by at least ``min_creators`` creators.

    Videos are deduplicated to their latest snapshot. A tag that is not also a title phrase is dropped as a common
    word if less than ``min_tagged_share`` of the videos mentioning it use it as a tag. A theme is a ``product`` if it
    directly follows the brand in at least ``min_branded_share`` of the titles containing it, and a ``topic`` otherwise.
    Leading and trailing ``stop_words`` are stripped from title phrases that do not follow the brand.
    ``er_lift`` compares the videos' engagement with their own creators' means, so a theme does not score well
    merely because high-engagement creators favour it; 1 means no difference.
    """
    tiebreakers = ["creator_handle", "brand", "title", "tags", "engagement_rate"]
    latest = first_per_key(
        youtube, ["video_id"], [desc("snapshot_ts"), desc("view_count"), *tiebreakers]
    )
    videos = work_table(
        latest.select(
            *_MENTION_COLUMNS,
            "tags",
            *(_normalize_text(name).alias(name) for name in ("brand", "title")),
        )
    )
    creator_means = videos.groupBy("creator_handle").agg(
        mean("engagement_rate").alias("usual_er")
    )
    creator_theme_stats = summarize(
        _extract_video_themes(videos, min_creators, stop_words),
        ["theme", "is_phrase", "creator_handle"],
        "row_count",
        "total_views",
        *partial_mean_aggs("engagement_rate"),
        *(count_if(flag).alias(flag) for flag in ("tagged", "in_title", "branded")),
    )
    lift = try_divide(
        F.sum("engagement_rate_sum") / MILLION,
        expr("sum(usual_er * engagement_rate_count)"),
    )
    is_product = try_divide(F.sum("branded"), F.sum("in_title")) >= min_branded_share
    return (
        attach(creator_theme_stats, creator_means, ["creator_handle"], match_nulls=True)
        .groupBy("theme", "is_phrase")
        .agg(
            when(is_product, "product").otherwise("topic").alias("theme_kind"),
            F.sum("row_count").alias("video_count"),
            count("creator_handle").alias("creator_count"),
            F.sum("tagged").alias("tagged_videos"),
            F.sum("in_title").alias("title_videos"),
            F.sum("total_views").alias("total_views"),
            F.round(pooled_mean("engagement_rate"), 5).alias("avg_er"),
            round_half_up(lift, 3).alias("er_lift"),
        )
        .filter(
            col("is_phrase")
            | (col("tagged_videos") >= col("video_count") * min_tagged_share)
        )
        .drop("is_phrase")
    )
