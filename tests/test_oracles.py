"""Jobs against independent DuckDB SQL over the same tables."""

import pytest

from casebook.jobs import incidents
from tests.compare import duck, same_rows

WAREHOUSE = ["care_snapshots", "care_archive"]


def test_police_counts_match(spark, sf01):
    got = incidents.police_engagement_ratio(spark, sf01).select(
        "staff", "scm_incident_number", "involved", "witness", "not_involved").collect()
    want = duck(incidents.POLICE_ENGAGEMENT_COUNTS_SQL, sf01, ["incidents"])
    ok, why = same_rows([tuple(r) for r in got], want)
    assert ok, why
