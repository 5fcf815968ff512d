"""Naive Bayes classifier that predicts item categories from title words.

The model is stored as two tables, so it scales to any number of categories and words. A title's
score for a category is the category's log prior, plus a penalty per in-vocabulary word (the
smoothed log likelihood of a word unseen in that category), plus a bonus for each word that was seen
in it. Only the bonuses require a join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.learning.reports import new_model_path, save_metrics
from doorstep.operators.combine import broadcast_if_small, join_skewed
from doorstep.operators.winners import max_row_per_key
from doorstep.sources import files
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import resolve_output_dir, save
from doorstep.sources.warehouse import Warehouse

HOLDOUT_MODULUS = 5
SMOOTHING = 0.3


class CategoryModel(NamedTuple):
    """`bonuses` has one row per observed (word, category) pair; `priors` has one per category."""

    bonuses: DataFrame
    priors: DataFrame

    @classmethod
    def train(cls, labelled_items: DataFrame, path: str) -> CategoryModel:
        """Count `words` per `item_category` and save the model to a new directory at `path`."""
        category = F.col("item_category").alias("category")
        pairs = labelled_items.select(category, F.explode("words").alias("word"))
        counts = materialize(pairs.groupBy("word", "category").count())
        vocab_size = max(counts.select("word").distinct().count(), 1)
        unseen_prob = SMOOTHING / (F.sum(F.size("words")) + SMOOTHING * vocab_size)
        model = cls(
            counts.select(
                "word",
                "category",
                _decimal_log(1 + F.col("count") / SMOOTHING).alias("bonus"),
            ),
            labelled_items.groupBy(category).agg(
                _decimal_log(F.count("*")).alias("prior"),
                _decimal_log(unseen_prob).alias("penalty"),
            ),
        )
        for name, table in model._asdict().items():
            table.write.parquet(files.join(path, name))
        return cls.load(labelled_items.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        return cls(
            *(spark.read.parquet(files.join(path, name)) for name in cls._fields)
        )

    def transform(self, items: DataFrame) -> DataFrame:
        """Add `predicted_category` based on `words`; null if the model has no categories."""
        title_words = (
            items.select("words")
            .distinct()
            .withColumn("word", F.explode_outer("words"))
        )
        vocabulary = broadcast_if_small(
            self.bonuses.select("word", F.lit(1).alias("known")).distinct()
        )
        titles = materialize(
            title_words.join(vocabulary, "word", "left")
            .groupBy("words")
            .agg(F.count("known").alias("n"))
        )
        base_score = F.col("prior") + F.col("n") * F.col("penalty")
        matched_scores = join_skewed(
            titles.withColumn("word", F.explode("words"))
            .join(broadcast_if_small(self.bonuses), "word")
            .groupBy("words", "n", "category")
            .agg(F.sum("bonus").alias("bonus")),
            self.priors,
            "category",
        ).withColumn("score", base_score + F.col("bonus"))

        # Among categories that share no word with a title, only the top-scoring one for its
        # in-vocabulary word count needs to be considered.
        lengths = F.lit([n for (n,) in titles.select("n").distinct().collect()] or [0])
        scores_by_length = self.priors.withColumn("n", F.explode(lengths)).withColumn(
            "score", base_score
        )
        fallback_scores = join_skewed(
            titles, max_row_per_key(scores_by_length, ["n"], ["score", "category"]), "n"
        )

        columns = ["words", "score", "category"]
        candidates = matched_scores.select(columns).union(
            fallback_scores.select(columns)
        )
        top_candidates = max_row_per_key(candidates, ["words"], columns[1:])
        predictions = top_candidates.select(
            "words", F.col("category").alias("predicted_category")
        )
        return join_skewed(items, predictions, "words", "left")


def tokenize_titles(items: DataFrame) -> DataFrame:
    """Add `words`, a sorted array of the title's distinct lowercase words."""
    words = F.regexp_extract_all(F.lower("item_title"), F.lit(r"(\p{L}+)"))
    return items.withColumn("words", F.sort_array(F.array_distinct(words)))


def _decimal_log(value: Column) -> Column:
    """Return the natural log as a decimal, so sums and ties do not depend on row order."""
    return F.log(value).cast("decimal(12,9)")


def fill_item_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every item's category from its title, to impute missing categories.

    A fifth of the labelled items is held out from training and used for the quality report.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model_name = "item_category"
    split = (
        F.when(F.coalesce("item_category", F.lit("")) == "", "unlabelled")
        .when(F.col("item_id") % HOLDOUT_MODULUS == 0, "held_out")
        .otherwise("train")
    )
    items = tokenize_titles(Warehouse(spark, data_dir).items).withColumn(
        "item_role", split
    )
    model_path = new_model_path(output_path, model_name)
    model = CategoryModel.train(items.where(F.col("item_role") == "train"), model_path)
    predictions = model.transform(items)

    columns = ["item_id", "item_role", "item_category", "predicted_category"]
    predictions = save(
        predictions.select(columns), output_path, f"{model_name}_predictions"
    )
    is_correct = (F.col("predicted_category") == F.col("item_category")).cast("double")
    metrics = predictions.where(F.col("item_role") == "held_out").agg(
        F.count("*").alias("held_out_items"), F.avg(is_correct).alias("accuracy")
    )
    save_metrics(metrics, output_path, model_name, model_path)
    return predictions
