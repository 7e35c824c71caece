"""Text classification and topic modelling for learners' reflections."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.answers import concat_answers
from rollbook.models import LATEST_TERM
from rollbook.models.saved import train_or_load_model
from rollbook.models.topics import fit_topics
from rollbook.operators import LEARNER_KEY, surveys
from rollbook.plans.outputs import OutputDir
from rollbook.plans.records import Records, Source
from rollbook.plans.surveys import combined_answers
from rollbook.scaling.joins import splittable_join, repartition_small_scan
from rollbook.scaling.lookups import create_local_df
from rollbook.storage import materialize

# Words are hashed into this many features, so none are dropped regardless of vocabulary size.
NUM_WORD_FEATURES = 2**18

_THEME_SCHEMA = "course string, group_name string, theme_no int, theme_words string, reflections bigint, share double"


def story_kind_prediction(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    term: str = LATEST_TERM,
    train: bool = True,
) -> DataFrame:
    """Predict each story's kind from its text, using naive Bayes trained on labelled stories from earlier terms.

    Scores the stories in ``term`` and any story whose kind was left blank.
    """
    stories = materialize(get_latest_stories(Records.open(spark, source)))
    stories = repartition_small_scan(stories, "row_id").withColumn(
        "words", tokenize_words("text")
    )
    is_training_row = (F.col("kind") != "") & ~F.col("course").contains(term)
    train_df = stories.where(is_training_row)
    unlabelled_df = stories.where(~is_training_row).drop("kind")
    if train and train_df.isEmpty():
        return unlabelled_df.selectExpr(
            "course", "row_id", "string(NULL) AS predicted_kind"
        )

    def fit() -> PipelineModel:
        stages = [
            StringIndexer(inputCol="kind", outputCol="label"),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
            ),
            # Most hash buckets are empty, so add-one smoothing would outweigh the observed counts.
            NaiveBayes(smoothing=0.01),
        ]
        return Pipeline(stages=stages).fit(train_df)

    model = train_or_load_model(spark, output_dir, "story_kinds", train, fit)
    predicted_kind = F.get(
        F.lit(model.stages[0].labels), F.col("prediction").cast("int")
    )
    return model.transform(unlabelled_df).select(
        "course", "row_id", predicted_kind.alias("predicted_kind")
    )


def get_latest_stories(records: Records) -> DataFrame:
    """Return the latest story submissions with their ``kind`` and ``text`` (the other reflective answers, joined)."""
    rules = records.rules
    kind_heading = F.lit(rules.story_kind_heading)
    tabs = surveys.with_combined_positions(records.modules, rules).select(
        *surveys.TAB_KEY,
        (F.array_position("questions", kind_heading) - 1)
        .cast("int")
        .alias("kind_position"),
        F.filter(
            "combined_positions",
            lambda position: F.get("questions", position) != kind_heading,
        ).alias("positions"),
    )
    stories = records.submissions.where(
        F.lower("module_name").contains(rules.story_module_phrase)
    )
    return (
        surveys.latest_submission(stories, rules)
        .join(tabs, surveys.TAB_KEY)
        .select(
            "course",
            "row_id",
            F.expr("coalesce(get(answers, kind_position), '') AS kind"),
            concat_answers("answers", "positions").alias("text"),
        )
    )


def reflection_themes(
    spark: SparkSession, source: Source, themes: int = 8, words_per_theme: int = 6
) -> DataFrame:
    """Fit a topic model to all learners' reflections and return each group's theme distribution.

    Returns one row per group and theme. ``theme_words`` lists the theme's top words, ``reflections`` counts the
    group's texts in which it is dominant, and ``share`` is its mean weight across all of the group's texts.
    A group's shares sum to 1.
    """
    records = Records.open(spark, source)
    reflections = materialize(
        combined_answers(spark, records).select(
            *LEARNER_KEY, "row_id", "concat_answers"
        )
    )
    tokenized_df = StopWordsRemover(
        inputCol="all_words", outputCol="words", locale="en_US"
    ).transform(
        repartition_small_scan(reflections, "row_id").withColumn(
            "all_words", tokenize_words("concat_answers", min_letters=3)
        )
    )
    texts = materialize(
        tokenized_df.select(
            *LEARNER_KEY,
            "words",
            F.transform("words", _feature_index).alias("features"),
        )
    )
    if (texts := texts.where("size(words) > 0")).isEmpty():
        return create_local_df(spark, [], _THEME_SCHEMA)

    topic_model = fit_topics(texts, themes, NUM_WORD_FEATURES)
    theme_names = F.lit(
        _build_theme_names(topic_model.telling_features(words_per_theme), texts)
    )
    aggregations = {
        **{
            f"led_{theme}": F.count_if(F.col("strongest") == theme)
            for theme in range(themes)
        },
        **{f"weight_{theme}": F.sum(F.col("mix")[theme]) for theme in range(themes)},
        "texts": F.count("*"),
    }
    learner_totals = (
        texts.select(*LEARNER_KEY, topic_model.mix_of("features").alias("mix"))
        .selectExpr("*", "array_position(mix, array_max(mix)) - 1 AS strongest")
        .groupBy(LEARNER_KEY)
        .agg(*(aggregation.alias(name) for name, aggregation in aggregations.items()))
    )
    # Explode to one row per theme last; doing it earlier would multiply the rows in every shuffle.
    theme_structs = (
        F.expr(f"({n} AS theme, led_{n} AS reflections, weight_{n} / texts AS share)")
        for n in range(themes)
    )
    return (
        splittable_join(records.rosters, learner_totals, LEARNER_KEY)
        .groupBy("course", "group_name")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .select("course", "group_name", F.inline(F.array(*theme_structs)))
        .select(
            "course",
            "group_name",
            F.expr("theme + 1 AS theme_no"),
            F.get(theme_names, "theme").alias("theme_words"),
            "reflections",
            "share",
        )
    )


def _build_theme_names(top_features: list[list[int]], texts: DataFrame) -> list[str]:
    """Name each theme by mapping each of its top features to the most frequent word in that hash bucket."""
    word_by_feature = dict(
        texts.selectExpr("explode(words) AS word")
        .withColumn("feature", _feature_index(F.col("word")))
        .where(
            F.col("feature").isin(
                [feature for theme in top_features for feature in theme]
            )
        )
        .groupBy("feature")
        .agg(F.mode("word", deterministic=True))
        .collect()
    )
    return [
        " ".join(
            word_by_feature[feature] for feature in theme if feature in word_by_feature
        )
        for theme in top_features
    ]


def _feature_index(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_WORD_FEATURES))


def tokenize_words(text_col: str, min_letters: int = 1) -> Column:
    """Split a text into lowercase words, in any Unicode script."""
    return F.regexp_extract_all(
        F.lower(text_col), F.lit(rf"\p{{L}}{{{min_letters},}}+"), 0
    )
