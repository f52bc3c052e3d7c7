import math

import pytest

from trailspark.plans import fidelity as pfd
from trailspark.testing import assert_same_rows, duckdb_frame

CASES = [
    (pfd.wasserstein_amount, pfd.WASSERSTEIN_AMOUNT_SQL),
    (pfd.wasserstein_time, pfd.WASSERSTEIN_TIME_SQL),
    (pfd.wasserstein_type, pfd.WASSERSTEIN_TYPE_SQL),
    (pfd.shared_histogram, pfd.SHARED_HISTOGRAM_SQL),
    (pfd.js_distance_amount, pfd.JS_DISTANCE_AMOUNT_SQL),
    (pfd.js_distance_type, pfd.JS_DISTANCE_TYPE_SQL),
    (pfd.js_distance_group, pfd.JS_DISTANCE_GROUP_SQL),
    (pfd.transition_fidelity, pfd.TRANSITION_FIDELITY_SQL),
    (pfd.journey_length_fidelity, pfd.JOURNEY_LENGTH_FIDELITY_SQL),
    (pfd.fidelity_report, pfd.FIDELITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql), rel=1e-7, abs_tol=1e-7)


def _cat(spark, rows):
    return spark.createDataFrame([("u", t) for t in rows], "use_case string, event_type string")


def test_worked_examples(spark):
    from trailspark.operators import fidelity as fd

    real, synth = _cat(spark, ["a", "a", "b"]), _cat(spark, ["b", "c", "c"])
    w = fd.wasserstein_categorical(real, synth, ["use_case"], "event_type").first()["distance"]
    assert math.isclose(w, 4 / 3, rel_tol=1e-9)
    js = fd.js_distance_categorical(real, synth, ["use_case"], "event_type").first()["distance"]
    assert math.isclose(js, 0.679778, abs_tol=1e-6)
    none = fd.js_distance_categorical(_cat(spark, ["a"]), _cat(spark, ["b"]), ["use_case"], "event_type").first()
    assert math.isclose(none["distance"], math.sqrt(math.log(2)), rel_tol=1e-12)


def test_wasserstein_laws(spark):
    from trailspark.operators import fidelity as fd

    def frame(vals):
        return spark.createDataFrame([("u", float(v)) for v in vals], "use_case string, v double")

    a, b = [1, 2, 2, 5, 9], [0, 3, 4]
    ab = fd.wasserstein(frame(a), frame(b), ["use_case"], "v").first()["distance"]
    ba = fd.wasserstein(frame(b), frame(a), ["use_case"], "v").first()["distance"]
    assert math.isclose(ab, ba, rel_tol=1e-12)
    assert fd.wasserstein(frame(a), frame(a), ["use_case"], "v").first()["distance"] == 0
    shifted = fd.wasserstein(frame([x + 7 for x in a]), frame([x + 7 for x in b]), ["use_case"], "v").first()["distance"]
    assert math.isclose(ab, shifted, rel_tol=1e-12)
