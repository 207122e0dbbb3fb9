"""Multinomial naive Bayes over tokens, with the model stored as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellworks.operators.counts import word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.tokens import tokenize
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, checkpoint_sized

# Logarithms are summed as fixed-point integers, so summation order cannot change a prediction.
LOG_SCALE = 1_000_000_000

# Sentinel added once per text to join in the class priors. Real tokens are never empty.
_PRIOR_TOKEN = ""


@dataclass(frozen=True)
class TextClassifier:
    """Predicts a label from token counts, with add-one smoothing and empirical class priors.

    Attributes:
        evidence: rows ``(word, label, weight, token_cost)``. ``weight`` is the log of a word's
            smoothed count for a label. For the empty sentinel word, it is the log of the label's
            row count, and ``token_cost`` is the log of its smoothed token count. Each vocabulary
            word also has a null-label row, used to count a text's in-vocabulary tokens.
    """

    dictionary: Dictionary
    evidence: SizedFrame

    @classmethod
    def train(
        cls, df: DataFrame, text_col: str, label_col: str, dictionary: Dictionary
    ) -> TextClassifier:
        """Train on rows with a non-null label. Supports any number of words and labels."""
        labelled = (
            df.select(text_col, label_col).toDF("text", "label").dropna(subset="label")
        )
        counts = checkpoint_sized(
            word_count(labelled, "text", dictionary, by=["label"])
        ).frame
        vocabulary = checkpoint_sized(counts.select("word").distinct())
        smoothed_total = F.coalesce(F.sum("cnt"), F.lit(0)) + max(vocabulary.rows, 1)
        priors = (
            counts.unionByName(labelled.select("label"), allowMissingColumns=True)
            .groupBy(F.lit(_PRIOR_TOKEN).alias("word"), "label")
            .agg(
                _fixed_point_log(F.count_if(F.col("cnt").isNull())).alias("weight"),
                _fixed_point_log(smoothed_total).alias("token_cost"),
            )
        )
        weights = counts.select(
            "word", "label", _fixed_point_log(F.col("cnt") + 1).alias("weight")
        )
        evidence = priors.unionByName(weights, allowMissingColumns=True).unionByName(
            vocabulary.frame, allowMissingColumns=True
        )
        return cls(dictionary, checkpoint_sized(evidence))

    def predict(
        self, df: DataFrame, text_col: str, key_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the most likely label as ``output_col``.

        ``key_cols`` must uniquely identify each row. Out-of-vocabulary tokens are ignored.
        """
        prior_tokens = df.select(*key_cols, F.lit(_PRIOR_TOKEN).alias("word"))
        tokens = tokenize(df, text_col, self.dictionary, key_cols).unionByName(
            prior_tokens
        )
        is_count_row = F.col("label").isNull()
        in_vocab_count = F.max(F.when(is_count_row, F.col("tokens")).otherwise(0)).over(
            Window.partitionBy(*key_cols)
        )
        predictions = (
            lookup_join(tokens, self.evidence, ["word"])
            .groupBy(*key_cols, "label")
            .agg(
                F.sum("weight").alias("weight"),
                F.max("token_cost").alias("token_cost"),
                F.count("*").alias("tokens"),
            )
            .withColumn(
                "surprise", in_vocab_count * F.col("token_cost") - F.col("weight")
            )
            .where(~is_count_row)
            .groupBy(*key_cols)
            .agg(F.min(F.struct("surprise", "label"))["label"].alias(output_col))
        )
        return df.join(predictions, list(key_cols), "left")


def _fixed_point_log(value: Column) -> Column:
    return (F.log(value) * LOG_SCALE).cast("long")
