"""Learned repairs: held-out accuracy against records whose answer is known."""

from pyspark.sql import functions as F

from reelhouse.functions import split_list
from reelhouse.plans import models
from reelhouse.plans.catalogue import current_catalogue


def test_type_classifier_held_out_accuracy(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/title_rows.parquet").where(F.col("type").isin(*models.KNOWN_TYPES))
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_type_model(train)
    scored = models.predict_types(model, test.select("file_id", "record_no", "type", "duration", "rating",
                                                     "listed_in", "description"))
    accuracy = scored.select(F.avg((F.col("predicted_type") == F.col("type")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_type_repairs_cover_every_misspelt_record(spark, odd):
    out = models.content_type_classifier(spark, odd)
    rows = spark.read.parquet(f"{odd}/title_rows.parquet")
    assert out.count() == rows.where(F.col("type").isNull() | ~F.col("type").isin(*models.KNOWN_TYPES)).count()
    assert out.where(~F.col("predicted_type").isin(*models.KNOWN_TYPES)).count() == 0


def test_genre_model_without_signal_stays_near_the_most_common_genre(spark, sf01):
    cat = current_catalogue(spark, sf01)
    train_titles, test_titles = cat.randomSplit([0.8, 0.2], seed=5)
    model = models.fit_genre_model(models.genre_training_set(train_titles))
    truth = test_titles.select("show_id", "description", F.array_distinct(split_list("listed_in")).alias("truth"))
    scored = models.predict_genres(model, truth)
    hit = scored.select(F.avg(F.array_contains("truth", F.col("predicted_genres")[0]).cast("double"))).first()[0]
    common = (models.genre_training_set(train_titles).groupBy("genre").count()
              .orderBy(F.desc("count")).first()["genre"])
    baseline = truth.select(F.avg(F.array_contains("truth", F.lit(common)).cast("double"))).first()[0]
    assert hit >= baseline - 0.05
    out = models.genre_tagging_from_description(spark, sf01)
    assert out.where(F.size("predicted_genres") != 3).count() == 0
