"""Products to recommend to each user, learnt from what all users viewed.

Views of a product by a user are factorised (alternating least squares), which finds
products that similar users view.  The first few recommendations come from there; the
rest are the most viewed products, which most users turn to next.  Whoever has bought a
product isn't shown it again.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.ranks import numbered
from shopstream.session import shared_dir

PERSONAL = 3  # of a user's recommendations
FACTORS, ROUNDS = 16, 8


def train(stg_page_views: DataFrame, path: str) -> None:
    """Learn from views and store the model, the products by popularity and the users under ``path``."""
    spark = stg_page_views.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is set
    views = stg_page_views.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("views"))
    views.write.parquet(f"{path}/views")
    views = spark.read.parquet(f"{path}/views")
    known = views.where("product_id is not null")
    products = known.groupBy("product_id").agg(F.sum("views").alias("views"))
    numbered(products, "popularity", [F.desc("views"), "product_id"]).write.parquet(f"{path}/products")
    numbered(views.select("user_id").distinct(), "user_no", ["user_id"]).write.parquet(f"{path}/users")
    ratings = (known.join(spark.read.parquet(f"{path}/products").select("product_id", F.col("popularity").cast("int")), "product_id")
               .join(spark.read.parquet(f"{path}/users"), "user_id")
               .select(F.col("user_no").cast("int").alias("user_no"), "popularity", F.log1p("views").alias("interest")))
    if not ratings.isEmpty():
        model = ALS(rank=FACTORS, maxIter=ROUNDS, implicitPrefs=True, seed=7, userCol="user_no", itemCol="popularity",
                    ratingCol="interest").fit(ratings)
        model.write().save(f"{path}/factors")


def recommend(spark: SparkSession, path: str, stg_orders: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, item_rank, product_id): ``n`` products for each user the stored model knows.

    None is among the user's ``stg_orders``; a user gets fewer only when no product is left.
    """
    users, products = spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/products")
    if products.isEmpty():
        return users.select("user_id", F.lit(1).alias("item_rank"), F.lit("").alias("product_id")).limit(0)
    bought = stg_orders.where("product_id is not null").select("user_id", "product_id").distinct()
    personal = (ALSModel.load(f"{path}/factors").recommendForAllUsers(PERSONAL)
                .select("user_no", F.posexplode("recommendations").alias("place", "found"))
                .select("user_no", F.col("found.popularity").cast("long").alias("popularity"), F.col("place").cast("long").alias("place")))
    # enough popular products that n are left without the bought ones
    n_bought = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_bought"))
    enough = F.explode(F.sequence(F.lit(1).cast("long"), n + F.coalesce("n_bought", F.lit(0))))
    popular = (users.join(n_bought, "user_id", "left").select("user_no", enough.alias("popularity"))
               .withColumn("place", PERSONAL + F.col("popularity")))
    candidates = (personal.unionByName(popular).groupBy("user_no", "popularity").agg(F.min("place").alias("place"))
                  .join(products.select("product_id", "popularity"), "popularity").join(users, "user_no")
                  .join(bought, ["user_id", "product_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return candidates.select("user_id", rank.alias("item_rank"), "product_id").where(F.col("item_rank") <= n)
