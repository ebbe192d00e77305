"""Models trained on the catalog with Spark MLlib: vote regression and genre tagging.

Both work on the latest version of each title, hold out a deterministic fifth of the labelled
titles (by a hash of title_id) for evaluation, and score every title. Feature building and
training are distributed MLlib stages; the feature table is checkpointed once so the
training passes do not recompute the parsing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    Imputer,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import clean_duration, split_list, vote_value
from marquee.operators.latest import latest_movie_versions
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import read_table

HOLDOUT_BUCKETS = 5

#: Boosting keeps each title's binned features (about a kilobyte) in memory and reads them again
#: for every tree level. Adaptive execution sizes partitions by the shuffled rows, which are an
#: order of magnitude smaller, so the feature table is divided by its number of titles instead.
TITLES_PER_PARTITION = 100_000


def _split(title_id: str = "title_id") -> F.Column:
    """'holdout' for a fixed fifth of titles (by hash), else 'train'."""
    bucket = F.pmod(F.xxhash64(title_id), F.lit(HOLDOUT_BUCKETS))
    return F.when(bucket == 0, F.lit("holdout")).otherwise(F.lit("train"))


def vote_features(movies: DataFrame) -> DataFrame:
    """Per latest title: label (vote) and raw features year, duration, log votes, genre and
    country lists."""
    latest = latest_movie_versions(
        movies, ["title_id", "year", "duration", "genre", "country", "votes", "avg_vote"]
    )
    empty = F.array().cast("array<string>")
    return latest.select(
        "title_id",
        vote_value("avg_vote").alias("label"),
        F.col("year").cast("double").alias("year"),
        clean_duration("duration").cast("double").alias("duration"),
        F.log1p(F.coalesce(F.col("votes"), F.lit(0)).cast("double")).alias("log_votes"),
        F.coalesce(split_list("genre"), empty).alias("genres"),
        F.coalesce(split_list("country"), empty).alias("countries"),
        _split().alias("split"),
    )


def _divided_by_titles(features: DataFrame, movies: DataFrame) -> DataFrame:
    """``features`` in partitions of about ``TITLES_PER_PARTITION`` titles at most.

    A larger catalog is divided evenly, into no fewer partitions than the cluster runs at once."""
    titles = movies.agg(F.approx_count_distinct("title_id")).first()[0]
    if titles <= TITLES_PER_PARTITION:
        return features
    at_once = movies.sparkSession.sparkContext.defaultParallelism
    return features.repartition(max(at_once, titles // TITLES_PER_PARTITION + 1), "title_id")


def vote_prediction(
    spark: SparkSession, tables_dir: str, max_iter: int = 20, model_path: str | None = None
) -> DataFrame:
    """Train a gradient-boosted tree regressor of the vote and score every title.

    Columns: title_id, split ('train', 'holdout', or 'unlabeled' when the title has no
    vote), avg_vote (the actual vote, may be null), predicted_vote. With ``model_path`` the
    fitted pipeline is saved there (replacing it) for later scoring.
    """
    ensure_checkpoint_dir(spark)
    movies = read_table(spark, tables_dir, "movies")
    features = _divided_by_titles(vote_features(movies), movies).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["year", "duration"], outputCols=["year_f", "duration_f"], strategy="median"),
            CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True, minDF=2.0),
            CountVectorizer(inputCol="countries", outputCol="country_vec", binary=True, minDF=2.0),
            VectorAssembler(
                inputCols=["year_f", "duration_f", "log_votes", "genre_vec", "country_vec"],
                outputCol="features",
            ),
            GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=5, seed=7),
        ]
    )
    training = features.filter((F.col("split") == "train") & F.col("label").isNotNull())
    model = pipeline.fit(training)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(features)
    split = F.when(F.col("label").isNull(), F.lit("unlabeled")).otherwise(F.col("split"))
    return scored.select(
        "title_id", split.alias("split"), F.col("label").alias("avg_vote"),
        F.col("prediction").alias("predicted_vote"),
    )


def score_votes(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Score every latest title with a vote model saved by :func:`vote_prediction`.

    Columns: title_id, avg_vote (the actual vote, may be null), predicted_vote.
    """
    from pyspark.ml import PipelineModel

    features = vote_features(read_table(spark, tables_dir, "movies"))
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select("title_id", F.col("label").alias("avg_vote"), F.col("prediction").alias("predicted_vote"))


def _tag(scored: DataFrame, labels: list[str], threshold: float) -> DataFrame:
    """predicted_genres (every genre at ``threshold`` or above, plus the most probable one)
    and top_genre from a naive Bayes output."""
    names = F.array(*[F.lit(g) for g in labels])
    probs = vector_to_array("probability")
    pairs = F.arrays_zip(names.alias("g"), probs.alias("q"))
    hits = F.transform(F.filter(pairs, lambda x: x["q"] >= threshold), lambda x: x["g"])
    top = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.withColumn("top_genre", top).withColumn(
        "predicted_genres", F.array_sort(F.array_union(F.array(top), hits))
    )


def tag_genres(
    spark: SparkSession, tables_dir: str, model_path: str, threshold: float = 0.25
) -> DataFrame:
    """Tag every latest title with a description using models saved by
    :func:`genre_from_description`. Columns: title_id, genres, predicted_genres, top_genre."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import NaiveBayesModel
    from pyspark.ml.feature import StringIndexerModel

    examples = genre_examples(read_table(spark, tables_dir, "movies"))
    featured = PipelineModel.load(f"{model_path}/text").transform(examples)
    labels = StringIndexerModel.load(f"{model_path}/labels").labels
    scored = NaiveBayesModel.load(f"{model_path}/bayes").transform(featured)
    return _tag(scored, labels, threshold).select("title_id", "genres", "predicted_genres", "top_genre")


def genre_examples(movies: DataFrame) -> DataFrame:
    """Per latest title with a description: its genre list and the description."""
    latest = latest_movie_versions(movies, ["title_id", "description", "genre"])
    return latest.filter(F.col("description").isNotNull()).select(
        "title_id",
        "description",
        F.coalesce(split_list("genre"), F.array().cast("array<string>")).alias("genres"),
        _split().alias("split"),
    )


def genre_from_description(
    spark: SparkSession, tables_dir: str, threshold: float = 0.25, model_path: str | None = None
) -> DataFrame:
    """Train a text classifier of genres from descriptions and tag every title.

    Text becomes TF-IDF features (tokenize, drop stop words, hash, weight). Each
    (title, listed genre) pair of the training titles is one example of a multinomial naive
    Bayes model, trained in a single pass. A title is tagged with every genre whose
    posterior probability reaches ``threshold``, and always with its most probable one.

    Columns: title_id, split, genres (listed), predicted_genres, top_genre. With
    ``model_path`` the text features, the label index and the classifier are saved under it
    (``text``, ``labels``, ``bayes``), replacing earlier ones.
    """
    ensure_checkpoint_dir(spark)
    movies = read_table(spark, tables_dir, "movies")
    examples = genre_examples(movies).checkpoint(eager=True)
    text = Pipeline(
        stages=[
            RegexTokenizer(inputCol="description", outputCol="tokens", pattern=r"(?U)\W+", minTokenLength=2),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        ]
    )
    training_titles = examples.filter((F.col("split") == "train") & (F.size("genres") > 0))
    text_model = text.fit(training_titles)
    featured = text_model.transform(examples).select("title_id", "split", "genres", "features")
    featured = featured.checkpoint(eager=True)

    pairs = featured.filter(F.col("split") == "train").select(
        "features", F.explode("genres").alias("genre")
    )
    indexer = StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc").fit(pairs)
    bayes = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(indexer.transform(pairs))
    if model_path:
        text_model.write().overwrite().save(f"{model_path}/text")
        indexer.write().overwrite().save(f"{model_path}/labels")
        bayes.write().overwrite().save(f"{model_path}/bayes")
    scored = bayes.transform(featured)
    tagged = _tag(scored, indexer.labels, threshold)
    return tagged.select("title_id", "split", "genres", "predicted_genres", "top_genre")
