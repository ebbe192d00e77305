"""The two models are checked by held-out accuracy on a catalog the test builds, in which the
vote depends on duration and the genre on the words of the description."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from marquee.plans import models
from marquee.plans.models import genre_from_description, score_votes, tag_genres, vote_prediction
from marquee.sources.tables import MOVIE_COLUMNS, MOVIE_SCHEMA

WORDS = {
    "Action": ["explosion", "chase", "gunfight", "mission", "soldier", "escape"],
    "Comedy": ["joke", "wedding", "laughter", "prank", "neighbour", "awkward"],
    "Horror": ["ghost", "haunted", "scream", "curse", "darkness", "creature"],
}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        genre = rng.choice(list(WORDS))
        words = [rng.choice(WORDS[genre]) for _ in range(8)] + [rng.choice(["city", "night", "family"])]
        duration = rng.randint(70, 170)
        vote = round(min(10.0, max(1.0, 2.0 + duration / 30 + rng.gauss(0, 0.2))), 1)
        row = {c: None for c in MOVIE_COLUMNS}
        row.update(
            title_id=f"tt{i:09d}", title=f"Film {i}", original_title=f"Film {i}", year=2000 + i % 20,
            genre=genre, duration=str(duration), country=rng.choice(["USA", "UK"]),
            description=" ".join(words), avg_vote=str(vote) if i % 17 else None,
            votes=rng.randint(10, 5000), updated_at=dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i),
        )
        rows.append(tuple(row[c] for c in MOVIE_COLUMNS))
    rows.append(rows[0])  # an exact repeat
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, MOVIE_SCHEMA).write.parquet(os.path.join(folder, "movies.parquet"))
    return folder


def test_vote_prediction_beats_the_mean_on_held_out_titles(spark, catalog, scratch):
    from pyspark.ml import PipelineModel

    scored = vote_prediction(spark, catalog, max_iter=20, model_path=os.path.join(scratch, "vote"))
    assert PipelineModel.load(os.path.join(scratch, "vote")) is not None
    rescored = score_votes(spark, catalog, os.path.join(scratch, "vote"))
    first = {r.title_id: r.predicted_vote for r in scored.collect()}
    again = {r.title_id: r.predicted_vote for r in rescored.collect()}
    assert first == again
    assert scored.count() == 900
    holdout = scored.filter(F.col("split") == "holdout")
    stats = holdout.agg(
        F.sqrt(F.avg((F.col("avg_vote") - F.col("predicted_vote")) ** 2)).alias("rmse"),
        F.stddev_pop("avg_vote").alias("spread"),
    ).first()
    assert stats["rmse"] < 0.5 * stats["spread"]
    assert scored.filter(F.col("split") == "unlabeled").count() > 0


def test_vote_model_partitions_hold_a_bounded_number_of_titles(spark, catalog, monkeypatch):
    monkeypatch.setattr(models, "TITLES_PER_PARTITION", 100)
    scored = vote_prediction(spark, catalog, max_iter=1)
    sizes = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 900
    assert max(sizes) < 200


def test_genre_classifier_tags_held_out_titles(spark, catalog, scratch):
    from pyspark.ml.classification import NaiveBayesModel

    tagged = genre_from_description(spark, catalog, model_path=os.path.join(scratch, "genre"))
    assert NaiveBayesModel.load(os.path.join(scratch, "genre", "bayes")).numClasses == 3
    again = tag_genres(spark, catalog, os.path.join(scratch, "genre"))
    assert sorted((r.title_id, r.top_genre) for r in again.collect()) == sorted(
        (r.title_id, r.top_genre) for r in tagged.collect()
    )
    assert tagged.count() == 900
    holdout = tagged.filter(F.col("split") == "holdout")
    hit = holdout.agg(F.avg(F.array_contains("genres", F.col("top_genre")).cast("double"))).first()[0]
    assert hit > 0.9
