"""Statistics of the register of privacy fines.

Every statistic counts only fines with a known amount and sums them (0 when there are none);
null group values are left out, except the empty article, which is a real article text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.fines_text import decision_date, fine_amount, quoted_articles
from trailspark.operators.ranking import ordered_index
from trailspark.operators.stats import quantile_columns

REGISTER_COLUMNS = [
    "decision_id", "country", "controller", "violation_type", "decision_date", "fine_eur",
    "fine_eur_value", "decision_date_value", "decision_year", "articles",
]


def clean_fine_register(fines: DataFrame) -> DataFrame:
    """Typed register: amount, decision date and year, and the article list; every row kept."""
    return (
        fines.withColumn("fine_eur_value", fine_amount())
        .withColumn("decision_date_value", decision_date())
        .withColumn("decision_year", F.year("decision_date_value").cast("int"))
        .withColumn("articles", quoted_articles())
        .select(*REGISTER_COLUMNS)
    )


def _known_amount_aggs(count_name: str = "number_of_fines", sum_name: str = "sum_of_fines"):
    return [
        F.count("fine_eur_value").alias(count_name),
        F.coalesce(F.sum("fine_eur_value"), F.lit(0.0)).alias(sum_name),
    ]


def fines_by(register: DataFrame, column: str) -> DataFrame:
    """Known-amount count and sum per non-null value of ``column``."""
    return register.where(F.col(column).isNotNull()).groupBy(column).agg(*_known_amount_aggs())


def fine_articles(register: DataFrame) -> DataFrame:
    """One row per (fine, quoted item); an article quoted twice gives two rows."""
    return register.select("decision_id", "country", "controller", "violation_type", "fine_eur_value",
                           F.explode("articles").alias("article"))


def fines_by_article(register: DataFrame) -> DataFrame:
    counts = fine_articles(register).groupBy("article").agg(
        *_known_amount_aggs("number_of_violations", "total_fines")
    )
    return ordered_index(
        counts, [], [F.col("number_of_violations").desc(), F.col("article").asc()], "rank"
    ).withColumn("rank", F.col("rank").cast("int")).select("article", "number_of_violations", "total_fines", "rank")


def fines_by_type(register: DataFrame) -> DataFrame:
    counts = fines_by(register, "violation_type")
    return ordered_index(
        counts, [], [F.col("number_of_fines").desc(), F.col("violation_type").asc()], "rank"
    ).withColumn("rank", F.col("rank").cast("int")).select("violation_type", "number_of_fines", "sum_of_fines", "rank")


def fines_overview(register: DataFrame) -> DataFrame:
    """One row: rows, unknown amounts, mean, median and sum of known amounts, date range."""
    base = register.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("fine_eur_value").isNull()).alias("n_unknown"),
        F.avg("fine_eur_value").alias("mean_fine"),
        F.coalesce(F.sum("fine_eur_value"), F.lit(0.0)).alias("sum_fine"),
        F.min("decision_date_value").alias("first_date"),
        F.max("decision_date_value").alias("last_date"),
        F.lit(1).alias("_one"),
    )
    median = quantile_columns(register.withColumn("_one", F.lit(1)), "fine_eur_value", ["_one"], {"median_fine": 0.5})
    return base.join(median, "_one", "left").select(
        "n_rows", "n_unknown", "mean_fine", "median_fine", "sum_fine", "first_date", "last_date"
    )


def fines_tail_means(register: DataFrame) -> DataFrame:
    """p10, p90, and the means of amounts at or above p90 and at or below p10."""
    known = register.where(F.col("fine_eur_value").isNotNull()).withColumn("_one", F.lit(1))
    bounds = quantile_columns(known, "fine_eur_value", ["_one"], {"p10": 0.1, "p90": 0.9})
    # One row of bounds joined by a constant key: each fine meets exactly one bounds row.
    tails = known.join(F.broadcast(bounds), "_one").groupBy("_one").agg(
        F.first("p10").alias("p10"), F.first("p90").alias("p90"),
        F.avg(F.when(F.col("fine_eur_value") >= F.col("p90"), F.col("fine_eur_value"))).alias("top_mean"),
        F.avg(F.when(F.col("fine_eur_value") <= F.col("p10"), F.col("fine_eur_value"))).alias("bottom_mean"),
    )
    one = register.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(tails, "_one", "left").select("p10", "p90", "top_mean", "bottom_mean")


def top_fines(register: DataFrame, n: int = 5) -> DataFrame:
    """The n largest known fines (ties by decision_id); a top-k, so Spark keeps n rows per task."""
    top = (
        register.where(F.col("fine_eur_value").isNotNull())
        .orderBy(F.col("fine_eur_value").desc(), F.col("decision_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("fine_eur_value").desc(), F.col("decision_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "decision_id", "country", "controller",
                      "fine_eur_value")


def top_fines_per_article(register: DataFrame, n: int = 3) -> DataFrame:
    """Per article, the n largest known fines quoting it; a fine quoting it twice counts once."""
    pairs = (
        fine_articles(register).where(F.col("fine_eur_value").isNotNull())
        .dropDuplicates(["decision_id", "article"])
    )
    w = Window.partitionBy("article").orderBy(F.col("fine_eur_value").desc(), F.col("decision_id").asc())
    # The bounded row_number lets Spark cut each article to n rows before the shuffle, so a
    # heavily quoted article does not load one task.
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "article", "rank", "decision_id", "country", "controller", "violation_type", "fine_eur_value"
    )


def top_articles_by_sum(register: DataFrame, n: int = 3) -> DataFrame:
    totals = fine_articles(register).groupBy("article").agg(
        F.coalesce(F.sum("fine_eur_value"), F.lit(0.0)).alias("total_fines")
    )
    top = totals.orderBy(F.col("total_fines").desc(), F.col("article").asc()).limit(n)
    w = Window.orderBy(F.col("total_fines").desc(), F.col("article").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "article", "total_fines")


def fines_breakdown(register: DataFrame) -> DataFrame:
    """The four breakdowns (year, country, type, article) in one long table."""
    year = fines_by(register, "decision_year").select(
        F.lit("year").alias("dimension"), F.col("decision_year").cast("string").alias("value"),
        "number_of_fines", "sum_of_fines")
    country = fines_by(register, "country").select(
        F.lit("country").alias("dimension"), F.col("country").alias("value"), "number_of_fines", "sum_of_fines")
    vtype = fines_by(register, "violation_type").select(
        F.lit("type").alias("dimension"), F.col("violation_type").alias("value"), "number_of_fines", "sum_of_fines")
    article = fine_articles(register).groupBy("article").agg(*_known_amount_aggs()).select(
        F.lit("article").alias("dimension"), F.col("article").alias("value"), "number_of_fines", "sum_of_fines")
    return year.unionByName(country).unionByName(vtype).unionByName(article)
