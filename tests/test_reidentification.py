import os

import pytest

from trailspark.plans import reidentification as re
from trailspark.testing import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_audit_equals_reference_sql(spark, tmp_path, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    audit = re.audit_synthetic_reidentification(spark, tables, str(tmp_path)).cache()
    assert_same_rows(audit, duckdb_frame(tables, re.AUDIT_SYNTHETIC_REIDENTIFICATION_SQL), rel=0, abs_tol=0)
    kept = audit.where("not singled_out").selectExpr("coalesce(sum(n_events), 0)").first()[0]
    assert audit.where("n_matches > 0").count() > 0
    assert spark.read.parquet(f"{tmp_path}/released_events").count() == kept
