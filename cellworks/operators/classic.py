"""Word counts using the looser tokenization rules of legacy fine-grained segmenters.

Count tables written by these segmenters differ from ours in five known ways, which are reproduced
here so that new counts can be merged into those tables:

* only a to z are letters;
* a mixed token keeps trailing connectors, so ``c++`` and ``end.`` are tokens;
* any number of periods and commas may appear between the digits of a number;
* dictionary words may mix letters or digits with Chinese, as in ``t恤``;
* after a short word nested in a longer one, characters up to the next word are emitted as unigrams.

The rules follow published behaviour and have not been validated against the output of any specific
segmenter. Compare both counts on a known text before merging the results.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellworks.functions.text import (
    CONNECTORS,
    CJK_CHAR_CLASS,
    RegexMatches,
    TokenRules,
)
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.lines import TEXT_ID, TEXT_ID_AND_COPIES, deduplicate_texts
from cellworks.operators.mixed_terms import MixedScriptTerms
from cellworks.operators.tokens import tokenize_with_positions
from cellworks.plans.sizing import checkpoint_sized, text_sized_shuffles

CLASSIC = TokenRules(
    string.ascii_uppercase,
    ("[a-z]++|[0-9](?:[.,]*+[0-9])*+", f"[a-z0-9][a-z0-9{CONNECTORS}]*+"),
)


def classic_word_count(
    df: DataFrame, text_col: str, dictionary: Dictionary
) -> DataFrame:
    """Count the occurrences (``cnt``) of each token (``word``) using the classic rules.

    Each task sorts its tokens, so partitions are kept small enough to sort in memory.
    """
    with text_sized_shuffles(df):
        return checkpoint_sized(_count_tokens(df, text_col, dictionary)).frame


def _count_tokens(df: DataFrame, text_col: str, dictionary: Dictionary) -> DataFrame:
    texts = deduplicate_texts(df, text_col)
    mixed_terms = MixedScriptTerms(
        dictionary.lexicon.where(F.col("kind") == "word"), CLASSIC
    )
    tokens = tokenize_with_positions(
        texts, text_col, dictionary, TEXT_ID_AND_COPIES, CLASSIC
    )
    end = F.col("start_pos") + F.length("word")
    span = F.struct("start_pos", "word")
    window = Window.partitionBy(*TEXT_ID).orderBy("start_pos", F.desc(F.length("word")))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap_end = F.least("next.start_pos", "widest.end")
    gap_text = F.substring(
        "widest.word", end - F.col("widest.start_pos") + 1, gap_end - end
    )
    gap_chars = RegexMatches(gap_text, f"[{CJK_CHAR_CLASS}]").words()
    unigrams = F.when(gap_end > end, gap_chars).otherwise(F.array())
    return (
        tokens.withColumns(
            {
                "next": F.lead(span).over(window),
                "widest": F.max(F.struct(end.alias("end"), "start_pos", "word")).over(
                    running_window
                ),
            }
        )
        .where(~F.col("next").eqNullSafe(span))
        .select(
            "copies", F.explode(F.array_append(unigrams, F.col("word"))).alias("word")
        )
        .unionByName(mixed_terms.find(texts, text_col, ["copies"]))
        .groupBy("word")
        .agg(F.sum("copies").alias("cnt"))
    )
