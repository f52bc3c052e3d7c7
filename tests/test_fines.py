import pytest

from trailspark.plans import fines as pf
from trailspark.testing import assert_same_rows, duckdb_frame

CASES = [
    (pf.clean_fine_register, pf.CLEAN_FINE_REGISTER_SQL),
    (pf.fines_by_year, pf.FINES_BY_YEAR_SQL),
    (pf.fines_by_country, pf.FINES_BY_COUNTRY_SQL),
    (pf.fines_by_type, pf.FINES_BY_TYPE_SQL),
    (pf.fines_by_article, pf.FINES_BY_ARTICLE_SQL),
    (pf.fines_overview, pf.FINES_OVERVIEW_SQL),
    (pf.fines_tail_means, pf.FINES_TAIL_MEANS_SQL),
    (pf.top_fines, pf.TOP_FINES_SQL),
    (pf.top_fines_per_article, pf.TOP_FINES_PER_ARTICLE_SQL),
    (pf.top_articles_by_sum, pf.TOP_ARTICLES_BY_SUM_SQL),
    (pf.fines_breakdown, pf.FINES_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql), rel=1e-9, abs_tol=1e-6)


def test_dirty_amounts_and_dates(spark):
    from trailspark.operators.fines import clean_fine_register

    rows = [
        (1, "A", "2020-01-31", "12,500", None, "Art. 6 GDPR, Art. 6 GDPR", "x"),
        (2, "A", "2020", "12 500", "c", "", "x"),
        (3, "B", "31.01.2020", "€ 100", "c", None, "y"),
        (4, None, "Unknown", "Only intervention", "c", "Art. 5,Art. 6", None),
        (5, "B", "2020-02-30", "1.5e3", "c", "Art. 5, ", "y"),
        (6, "B", "", "5d", "c", "Art. 5", "y"),
        (7, "B", None, "-7", "c", "Art. 5", "y"),
        (8, "B", "2021-12-01", "nan", "c", "Art. 5", "y"),
    ]
    df = spark.createDataFrame(rows, "decision_id long, country string, decision_date string, fine_eur string, "
                                     "controller string, quoted_articles string, violation_type string")
    got = {r["decision_id"]: r for r in clean_fine_register(df).collect()}
    assert got[1]["fine_eur_value"] == 12500.0 and got[2]["fine_eur_value"] == 12500.0
    assert got[3]["fine_eur_value"] is None and got[4]["fine_eur_value"] is None
    assert got[5]["fine_eur_value"] == 1500.0 and got[6]["fine_eur_value"] is None
    assert got[7]["fine_eur_value"] == -7.0 and got[8]["fine_eur_value"] is None
    assert got[1]["decision_year"] == 2020 and got[2]["decision_year"] is None
    assert got[3]["decision_date_value"] is None and got[5]["decision_date_value"] is None
    assert got[1]["articles"] == ["Art. 6 GDPR", "Art. 6 GDPR"]
    assert got[2]["articles"] == [""] and got[3]["articles"] == [""]
    assert got[4]["articles"] == ["Art. 5,Art. 6"] and got[5]["articles"] == ["Art. 5", ""]
