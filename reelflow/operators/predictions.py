"""How each user would rate each movie, learned from earlier ratings.

A prediction is the movie's mean rating plus a share of the user's taste. Taste
is what alternating least squares finds in the differences from the means. A
fifth of the ratings is kept from that fit and tells how far taste can be
trusted: where ratings follow no pattern, its share falls to nothing and the
mean remains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.session import checkpoint_root

#: Ratings at the overall mean that every movie starts with, so that few ratings do not make an extreme mean.
PRIOR_RATINGS = 2
#: Users are numbered in this many parts at once.
NUMBERING_PARTS = 1024
LOWEST, MIDDLE, HIGHEST = 1.0, 3.0, 5.0


def earlier_and_later(ratings: DataFrame, days: int = 180) -> tuple[DataFrame, DataFrame]:
    """Ratings up to ``days`` before the last one, and those after that."""
    last = ratings.agg(F.max(F.unix_seconds("ts"))).first()[0] or 0
    later = F.unix_seconds("ts") > last - days * 86400
    return ratings.where(~later), ratings.where(later)


def numbered_users(ratings: DataFrame) -> DataFrame:
    """``user_id, user``: every user with a whole number of their own, as the fit needs numbers."""
    part = F.pmod(F.xxhash64("user_id"), F.lit(NUMBERING_PARTS)).alias("part")
    users = ratings.select("user_id").distinct().select("user_id", part)
    # One row per part.
    sizes = users.groupBy("part").count()
    starts = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("user_id"))
    return users.join(F.broadcast(starts), "part").select("user_id", (F.col("start") + place).cast("int").alias("user"))


@dataclass(frozen=True)
class RatingModel:
    """A learned model, kept as tables in a folder: ``movies``, ``users`` and ``overall``."""

    path: str

    def learn(self, ratings: DataFrame, rank: int = 8, blocks: int = 32) -> None:
        """Learn from ``user_id, movie_id, rating``, one row per user and movie.

        The ratings are read several times, so they should come from a stored
        table. One task of the fit holds the ratings of a ``blocks``-th of the
        movies, which for one movie are at most as many as there are users.
        """
        spark = ratings.sparkSession
        checkpoint_root(spark)  # the fit cuts its lineage there
        mean = ratings.agg(F.avg("rating")).first()[0]
        mean = MIDDLE if mean is None else mean
        total = F.sum("rating") + F.lit(PRIOR_RATINGS * mean)
        means = ratings.groupBy("movie_id").agg((total / (F.count(F.lit(1)) + PRIOR_RATINGS)).alias("movie_mean"))
        means.write.parquet(f"{self.path}/means")
        means = spark.read.parquet(f"{self.path}/means")
        numbered_users(ratings).write.parquet(f"{self.path}/numbers")
        numbers = spark.read.parquet(f"{self.path}/numbers")

        kept = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)) == 0
        differences = (ratings.where(~kept).join(means, "movie_id").join(numbers, "user_id")
                       .select("user", "movie_id", (F.col("rating") - F.col("movie_mean")).cast("float").alias("difference")))
        users, movies = "user_id string, user_taste array<float>", "movie_id int, movie_taste array<float>"
        users, movies = spark.createDataFrame([], users), spark.createDataFrame([], movies)
        if not differences.isEmpty():
            fit = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="user", itemCol="movie_id", ratingCol="difference",
                      numUserBlocks=blocks, numItemBlocks=blocks, seed=1).fit(differences)
            users = fit.userFactors.withColumnRenamed("id", "user").join(numbers, "user").select(
                "user_id", F.col("features").alias("user_taste"))
            movies = fit.itemFactors.select(F.col("id").alias("movie_id"), F.col("features").alias("movie_taste"))
        users.write.parquet(f"{self.path}/users")
        means.join(movies, "movie_id", "left").write.parquet(f"{self.path}/movies")

        # The share of taste that brings the kept ratings closest to their predictions.
        difference = F.col("rating") - F.col("movie_mean")
        share = self._with_taste(ratings.where(kept)).agg(
            F.sum(difference * F.col("taste")) / F.nullif(F.sum(F.col("taste") * F.col("taste")), F.lit(0.0))).first()[0]
        overall = [(float(mean), min(max(share or 0.0, 0.0), 1.0))]
        spark.createDataFrame(overall, "mean double, taste_share double").coalesce(1).write.parquet(f"{self.path}/overall")

    def _with_taste(self, pairs: DataFrame) -> DataFrame:
        spark: SparkSession = pairs.sparkSession
        products = F.zip_with("user_taste", "movie_taste", lambda u, m: (u * m).cast("double"))
        taste = F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
        joined = (pairs.join(spark.read.parquet(f"{self.path}/movies"), "movie_id", "left")
                  .join(spark.read.parquet(f"{self.path}/users"), "user_id", "left"))
        return joined.withColumn("taste", F.coalesce(taste, F.lit(0.0))).drop("user_taste", "movie_taste")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of ``user_id`` and ``movie_id`` with a ``prediction`` from 1 to 5.

        An unknown user has no taste, and an unknown movie the mean of all ratings.
        """
        overall = pairs.sparkSession.read.parquet(f"{self.path}/overall").first()
        expected = F.coalesce("movie_mean", F.lit(overall.mean)) + F.col("taste") * overall.taste_share
        prediction = F.least(F.greatest(expected, F.lit(LOWEST)), F.lit(HIGHEST))
        return self._with_taste(pairs).select(*pairs.columns, prediction.alias("prediction"))
