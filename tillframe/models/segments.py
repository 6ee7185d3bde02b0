"""Segment sales areas by margin, marketing share and product line mix using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, stddev_pop

from tillframe.coffee.tables import CoffeeTables
from tillframe.functions.arithmetic import null_to_zero, sum_if
from tillframe.sources.scratch import stage

FEATURES = ("margin", "marketing_share", "leaves_share")

# A feature with a standard deviation below this varies only by floating-point error, and is treated as constant.
MIN_SPREAD = 1e-13


def area_profiles(tables: CoffeeTables) -> DataFrame:
    """Return profit, marketing cost and Leaves sales as fractions of sales, for every area with positive sales."""
    numerators = (
        F.sum("act_profit"),
        F.sum("act_marketing"),
        sum_if(col("prod_line") == "Leaves", "act_sales"),
    )
    facts_by_area = tables.facts_with_product().groupBy("area_id")
    area_totals = facts_by_area.agg(F.sum("act_sales"), *numerators).toDF(
        "area_id", "sales", *FEATURES
    )
    shares = [
        (null_to_zero(name).cast("double") / col("sales").cast("double")).alias(name)
        for name in FEATURES
    ]
    return tables.with_area(area_totals.where(col("sales") > 0)).select(
        "area_id", *shares
    )


def segment_areas(
    tables: CoffeeTables, n_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each area's profile and `segment`, numbered by ascending margin. Features are scaled to unit variance."""
    profiles = stage(area_profiles(tables), "area_profiles")
    stddevs = profiles.agg(*map(stddev_pop, FEATURES)).first()
    scaled_features = [
        col(name) / stddev
        for name, stddev in zip(FEATURES, stddevs)
        if stddev and stddev > MIN_SPREAD
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=100).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *profiles.columns, segment_ids[col("prediction")].alias("segment")
    )


def area_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sales areas into four segments by margin, marketing share and product line mix."""
    return segment_areas(CoffeeTables.read(spark, data_dir))
