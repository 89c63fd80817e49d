"""What users complain about: words that set bad feedback apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.money import half_up_ratio

LETTER_OR_NUMBER = r"[\p{L}\p{N}]"
OUTER_CHARACTERS = r"^[^\p{L}\p{N}\p{M}]+|[^\p{L}\p{N}\p{M}]+$"


def comment_words(comment: Column) -> Column:
    """The different words of a comment, of any script.

    Words stand between Unicode white space, are lower-cased, and lose leading
    and trailing characters other than letters, numbers and combining marks.
    """
    pieces = F.array_distinct(F.split(F.lower(comment), r"\p{IsWhite_Space}+"))
    words = F.transform(pieces, lambda piece: F.regexp_replace(piece, OUTER_CHARACTERS, ""))
    return F.filter(F.array_distinct(words), lambda word: word.rlike(LETTER_OR_NUMBER))


def feature_complaint_terms(feedback: DataFrame, low_rating: int = 2, terms: int = 10) -> DataFrame:
    """Per feature the words most typical of comments rated ``low_rating`` or less.

    A word is ranked by the percentage of low comments that contain it less
    that of the other comments, both of the same feature; ties go by code
    point.  ``feedback`` has one row for each ``feedback_id``.  Features without
    low comments, or without others, are left out.
    """
    comments = feedback.where("feature_id is not null and comment is not null").select(
        "feature_id", (F.col("rating") <= low_rating).alias("low"), "comment")
    sizes = comments.groupBy("feature_id").agg(
        F.count_if("low").alias("all_low"), F.count_if(~F.col("low")).alias("all_other")).where(
        "all_low > 0 and all_other > 0")
    words = (comments.select("feature_id", "low", F.explode(comment_words(F.col("comment"))).alias("word"))
             .groupBy("feature_id", "word").agg(F.count_if("low").alias("low_comments"),
                                                F.count_if(~F.col("low")).alias("other_comments")))
    # the difference of both shares, times a factor that is the same for all words of a feature
    lead = (F.col("low_comments").cast("decimal(19,0)") * F.col("all_other").cast("decimal(19,0)")
            - F.col("other_comments").cast("decimal(19,0)") * F.col("all_low").cast("decimal(19,0)"))
    best = Window.partitionBy("feature_id").orderBy(F.desc("lead"), "word")
    return (words.join(F.broadcast(sizes), "feature_id").withColumn("lead", lead).where("lead > 0")
            .withColumn("word_rank", F.row_number().over(best)).where(F.col("word_rank") <= terms)
            .select("feature_id", "word_rank", "word", "low_comments",
                    half_up_ratio("low_comments", "all_low", 100, num_scale=0).alias("low_pct"),
                    half_up_ratio("other_comments", "all_other", 100, num_scale=0).alias("other_pct")))
