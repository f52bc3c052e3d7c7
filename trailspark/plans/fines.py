"""Fines-register jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators import fines as fo
from trailspark.sources import sinks
from trailspark.sources.tables import fine_decisions


def _register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.clean_fine_register(fine_decisions(spark, tables_dir))


def clean_fine_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed register, table ``register``, and return it."""
    return sinks.write_tables(spark, {"register": _register(spark, tables_dir)}, out_dir, "fine-register")["register"]


def fines_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.fines_by(_register(spark, tables_dir), "decision_year")


def fines_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.fines_by(_register(spark, tables_dir), "country")


def fines_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.fines_by_type(_register(spark, tables_dir))


def fines_by_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.fines_by_article(_register(spark, tables_dir))


def fines_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.fines_overview(_register(spark, tables_dir))


def fines_tail_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.fines_tail_means(_register(spark, tables_dir))


def top_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.top_fines(_register(spark, tables_dir))


def top_fines_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.top_fines_per_article(_register(spark, tables_dir))


def top_articles_by_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.top_articles_by_sum(_register(spark, tables_dir))


def fines_breakdown(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The register's statistics job: writes every breakdown, the overview, tails and top lists.

    Returns all breakdowns in one table. The typed register feeds all outputs, so it is written once to the
    shared checkpoint folder and read back.
    """
    register = sinks.stage(spark, _register(spark, tables_dir), "fine-register")
    return sinks.write_tables(spark, {
        "by_year": fo.fines_by(register, "decision_year"),
        "by_country": fo.fines_by(register, "country"),
        "by_type": fo.fines_by_type(register),
        "by_article": fo.fines_by_article(register),
        "breakdown": fo.fines_breakdown(register),
        "overview": fo.fines_overview(register),
        "tail_means": fo.fines_tail_means(register),
        "top_fines": fo.top_fines(register),
        "top_fines_per_article": fo.top_fines_per_article(register),
        "top_articles_by_sum": fo.top_articles_by_sum(register),
    }, out_dir, "fine-statistics")["breakdown"]


# Reference SQL for the tests (DuckDB).

CLEAN_FINE_REGISTER_SQL = r"""
WITH t AS (
  SELECT *, replace(replace(fine_eur, ',', ''), ' ', '') AS cleaned FROM fine_decisions)
SELECT decision_id, country, controller, violation_type, decision_date, fine_eur,
       CASE WHEN regexp_full_match(cleaned, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(cleaned AS DOUBLE) END AS fine_eur_value,
       CASE WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(decision_date, '%Y-%m-%d')::DATE END AS decision_date_value,
       CAST(year(CASE WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(decision_date, '%Y-%m-%d')::DATE END) AS INTEGER) AS decision_year,
       string_split(coalesce(quoted_articles, ''), ', ') AS articles
FROM t"""

_REG = "WITH reg AS (" + CLEAN_FINE_REGISTER_SQL + "),\nart AS (SELECT *, unnest(articles) AS article FROM reg)\n"

FINES_BY_YEAR_SQL = _REG + """
SELECT decision_year, count(fine_eur_value) AS number_of_fines, coalesce(sum(fine_eur_value), 0) AS sum_of_fines
FROM reg WHERE decision_year IS NOT NULL GROUP BY 1"""

FINES_BY_COUNTRY_SQL = _REG + """
SELECT country, count(fine_eur_value) AS number_of_fines, coalesce(sum(fine_eur_value), 0) AS sum_of_fines
FROM reg WHERE country IS NOT NULL GROUP BY 1"""

FINES_BY_TYPE_SQL = _REG + """
SELECT violation_type, count(fine_eur_value) AS number_of_fines,
       coalesce(sum(fine_eur_value), 0) AS sum_of_fines,
       CAST(row_number() OVER (ORDER BY count(fine_eur_value) DESC, violation_type) AS INTEGER) AS rank
FROM reg WHERE violation_type IS NOT NULL GROUP BY 1"""

FINES_BY_ARTICLE_SQL = _REG + """
SELECT article, count(fine_eur_value) AS number_of_violations,
       coalesce(sum(fine_eur_value), 0) AS total_fines,
       CAST(row_number() OVER (ORDER BY count(fine_eur_value) DESC, article) AS INTEGER) AS rank
FROM art GROUP BY 1"""

FINES_OVERVIEW_SQL = _REG + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE fine_eur_value IS NULL) AS n_unknown,
       avg(fine_eur_value) AS mean_fine, median(fine_eur_value) AS median_fine,
       coalesce(sum(fine_eur_value), 0) AS sum_fine,
       min(decision_date_value) AS first_date, max(decision_date_value) AS last_date
FROM reg"""

FINES_TAIL_MEANS_SQL = _REG + """,
b AS (SELECT quantile_cont(fine_eur_value, 0.1) AS p10, quantile_cont(fine_eur_value, 0.9) AS p90
      FROM reg WHERE fine_eur_value IS NOT NULL)
SELECT p10, p90,
       (SELECT avg(fine_eur_value) FROM reg WHERE fine_eur_value >= p90) AS top_mean,
       (SELECT avg(fine_eur_value) FROM reg WHERE fine_eur_value <= p10) AS bottom_mean
FROM b"""

TOP_FINES_SQL = _REG + """
SELECT CAST(row_number() OVER (ORDER BY fine_eur_value DESC, decision_id) AS INTEGER) AS rank,
       decision_id, country, controller, fine_eur_value
FROM reg WHERE fine_eur_value IS NOT NULL ORDER BY fine_eur_value DESC, decision_id LIMIT 5"""

TOP_FINES_PER_ARTICLE_SQL = _REG + """,
pairs AS (SELECT DISTINCT decision_id, country, controller, violation_type, fine_eur_value, article
          FROM art WHERE fine_eur_value IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY article
                                        ORDER BY fine_eur_value DESC, decision_id) AS INTEGER) AS rank
      FROM pairs)
SELECT article, rank, decision_id, country, controller, violation_type, fine_eur_value FROM r WHERE rank <= 3"""

TOP_ARTICLES_BY_SUM_SQL = _REG + """,
t AS (SELECT article, coalesce(sum(fine_eur_value), 0) AS total_fines FROM art GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_fines DESC, article) AS INTEGER) AS rank, article, total_fines
FROM t ORDER BY total_fines DESC, article LIMIT 3"""

FINES_BREAKDOWN_SQL = _REG + """
SELECT 'year' AS dimension, CAST(decision_year AS VARCHAR) AS value, count(fine_eur_value) AS number_of_fines,
       coalesce(sum(fine_eur_value), 0) AS sum_of_fines FROM reg WHERE decision_year IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'country', country, count(fine_eur_value), coalesce(sum(fine_eur_value), 0)
FROM reg WHERE country IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'type', violation_type, count(fine_eur_value), coalesce(sum(fine_eur_value), 0)
FROM reg WHERE violation_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'article', article, count(fine_eur_value), coalesce(sum(fine_eur_value), 0) FROM art GROUP BY 2"""
