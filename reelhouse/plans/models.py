"""Learned repairs for delivered records: genres predicted from the
description, and the film/show type predicted from the text fields.

Both are Spark ML pipelines (hashed term frequencies, IDF weighting and a
logistic regression), trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import split_list
from reelhouse.operators.dedup import keep_first
from reelhouse.plans.catalogue import current_catalogue
from reelhouse.plans.nightly import curated_night
from reelhouse.session import run_folder
from reelhouse.sources.parquet import read_table

KNOWN_TYPES = ("Movie", "TV Show")
_WORDS = r"[\p{L}\p{N}]+"


class TextModel:
    """A fitted text classifier: the label names and the feature and
    regression stages. Labels are indexed only for training, so records
    with an unseen or missing label can still be scored."""

    def __init__(self, labels: list[str], stages):
        self.labels, self.stages = labels, stages

    def transform(self, df: DataFrame) -> DataFrame:
        return self.stages.transform(df)


def _persisted(model, folder: str):
    """Save a fitted regression and load it back. The loaded copy carries
    no training summary (which holds a reference to the session), so it can
    be shipped to tasks from any session; the saved copy is the artefact a
    later scoring job reads."""
    model.write().overwrite().save(folder)
    return LogisticRegressionModel.load(folder)


def _regression(penalty: float) -> LogisticRegression:
    """Trains until the loss changes by less than the tolerance."""
    return LogisticRegression(regParam=penalty, tol=1e-5, maxIter=1_000_000)


def _fit_text_model(training: DataFrame, text_col: str, label_col: str, features: int,
                    grid: tuple[float, ...] = (0.01, 0.3, 10.0)) -> TextModel:
    """Index labels, featurise the text, and pick the regularisation of the
    logistic regression by log loss on the rows of a held-out fifth of the
    titles, so weak or absent signal falls back to the label frequencies. The
    model is then fitted with it on all training rows."""
    spark = training.sparkSession
    folder = run_folder(spark, "text-model")
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip").fit(training)
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=_WORDS, gaps=False, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
    ]).fit(indexer.transform(training))
    data = featurize.transform(indexer.transform(training)).select(
        "features", "label", (F.pmod(F.xxhash64(F.coalesce("show_id", text_col)), F.lit(5)) == 0).alias("held_out")).checkpoint()
    fit_part, held_out = data.where("NOT held_out"), data.where("held_out")
    loss = MulticlassClassificationEvaluator(metricName="logLoss")
    best = None
    for reg in grid:
        score = loss.evaluate(_regression(reg).fit(fit_part).transform(held_out))
        if best is None or score < best[0]:
            best = (score, reg)
    final = _persisted(_regression(best[1]).fit(data), folder)
    return TextModel(list(indexer.labels), PipelineModel(stages=[featurize, final]))


def genre_training_set(cat: DataFrame) -> DataFrame:
    """(show_id, description, genre) for every genre a current title lists."""
    return cat.select("show_id", "description", F.explode(F.array_distinct(split_list("listed_in"))).alias("genre"))


def fit_genre_model(training: DataFrame) -> TextModel:
    return _fit_text_model(training, "description", "genre", 1 << 12)


def predict_genres(model, records: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most likely genres of each record, with their probabilities."""
    labels = model.labels
    scored = model.transform(records.where(F.col("description").isNotNull()))
    probs = vector_to_array("probability")
    ranked = F.slice(F.array_sort(F.transform(
        F.arrays_zip(F.array(*[F.lit(x) for x in labels]).alias("g"), probs.alias("p")),
        lambda z: F.struct((-z["p"]).alias("k"), z["g"].alias("g"), z["p"].alias("p")))), 1, top)
    ranked_rows = scored.select(*records.columns, ranked.alias("_ranked"))
    return ranked_rows.select(*records.columns, F.transform("_ranked", lambda z: z["g"]).alias("predicted_genres"),
                              F.transform("_ranked", lambda z: z["p"]).alias("probabilities"))


def genre_tagging_from_description(spark: SparkSession, folder: str) -> DataFrame:
    """Train on current titles' genre lists; predict genres for delivered
    records whose genre list is missing or empty."""
    model = fit_genre_model(genre_training_set(current_catalogue(spark, folder)))
    rows = read_table(spark, folder, "title_rows")
    untagged = rows.where(F.col("listed_in").isNull() | (F.size(split_list("listed_in")) == 0)).select(
        "file_id", "record_no", "show_id", "title", "description")
    return predict_genres(model, untagged)


def nightly_genre_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the titles of the latest nightly export; predict genres for
    its titles that were never given a genre list."""
    exports = read_table(spark, folder, "nightly_exports")
    night = exports.agg(F.max("exported_on")).first()[0]
    model = fit_genre_model(genre_training_set(curated_night(exports, night)))
    untagged = exports.where((F.col("exported_on") == F.lit(night)) & F.col("show_id").isNotNull()
                             & F.col("listed_in").isNull() & F.col("description").isNotNull())
    first = keep_first(untagged, ["show_id"], [F.col("file_id").asc(), F.col("record_no").asc()])
    return predict_genres(model, first.select("show_id", "title", "description"))


def type_text(df: DataFrame) -> DataFrame:
    """The text a record's type is learned from: duration, rating, genres
    and description."""
    return df.withColumn("_text", F.concat_ws(" ", "duration", "rating", "listed_in", "description"))


def fit_type_model(records: DataFrame) -> TextModel:
    training = type_text(records.where(F.col("type").isin(*KNOWN_TYPES)))
    return _fit_text_model(training, "_text", "type", 1 << 14)


def predict_types(model, records: DataFrame) -> DataFrame:
    labels = model.labels
    scored = model.transform(type_text(records))
    probs = vector_to_array("probability")
    best = F.array_max(probs)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), (F.array_position(probs, best)).cast("int"))
    return scored.select(*records.columns, label.alias("predicted_type"), best.alias("probability"))


def content_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn film versus show from records with a well-formed type; predict
    it for records whose type is missing or misspelt."""
    rows = read_table(spark, folder, "title_rows")
    model = fit_type_model(rows)
    repair = rows.where(F.col("type").isNull() | ~F.col("type").isin(*KNOWN_TYPES)).select(
        "file_id", "record_no", "show_id", "type", "duration", "rating", "listed_in", "description")
    return predict_types(model, repair).select("file_id", "record_no", "show_id", "type", "predicted_type",
                                               "probability")
