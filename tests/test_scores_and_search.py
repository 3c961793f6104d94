"""Peer scores, cohorts and code search on small rows made up for the tests."""

import datetime as dt

import pytest
from casebook.plans import scores as S

D = dt.date


@pytest.fixture(scope="module")
def incidents(spark):
    rows = [("i1", "y1", "ann", "L5 Restraint", 1), ("i1", "y1", "ann", "L1 Verbal", 1), ("i1", "y1", "bo", " l2 escort", 1), ("i1", "y1", "cy", "L0 None", 1),
            ("i2", "y1", "bo", "L4 Seclusion", 2), ("i3", "y2", "ann", "L3 Hold", 3), ("i1", "y1", None, "L3 Hold", 1), ("i1", "y1", "di", "unknown", 1)]
    return spark.createDataFrame([(i, y, s, lvl, dt.datetime(2024, 1, d)) for i, y, s, lvl, d in rows],
                                 "scm_incident_number string, youth string, staff string, int_level string, incident_date timestamp")


def test_staff_are_compared_with_the_others_of_an_incident(incidents):
    assert {r.staff: r.score for r in S.incident_peer_score(incidents).collect()} == {"ann": 4.0, "bo": -0.5, "cy": -3.5}
    assert S.incident_peer_score(incidents, start="2024-01-02").isEmpty()


def test_staff_are_compared_with_the_others_first_incident_with_a_youth(incidents):
    # bo: levels 2 then 4 with y1, so a mean of 3 and a first level of 2.
    assert {r.staff: r.score for r in S.subject_peer_score(incidents).collect()} == {"ann": 4.0, "bo": 0.5, "cy": -3.5}
    assert {r.staff: r.score for r in S.subject_peer_score(incidents, peer_basis="mean").collect()} == {"ann": 3.5, "bo": 0.5, "cy": -4.0}


def test_highest_mean_scores_with_ties_by_name(spark):
    scores = spark.createDataFrame([("b", 2.0), ("b", 0.0), ("a", 1.0), ("c", 3.0), ("d", -1.0)], "staff string, score double")
    assert [tuple(r) for r in S.top_peer_deviations(scores, 3).orderBy("rank").collect()] == [(1, "c", 3.0, 1), (2, "a", 1.0, 1), (3, "b", 1.0, 2)]


def test_engagement_ratios_round_half_to_even_and_skip_zero_divisors(spark):
    rows = [("1/P", "ann", 1, 0, 0)] + [("1/P", "ann", 0, 1, 0)] * 8 + [("2/P", "bo", 1, 0, None), ("3", "cy", 1, 1, 1), ("1/P", None, 1, 1, 1)]
    df = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)] + [(0, *rows[0])], "scm_id int, scm_incident_number string, staff string, "
                               "actual_involved_flag int, witness_flag int, not_involved_flag int")
    assert {r.staff: tuple(r)[2:] for r in S.engagement_score(df).collect()} == {"ann": (1, 8, 0, 0.12, None), "bo": (1, 0, 0, None, None)}
    assert {r.staff: r.ratio for r in S.engagement_per_actor(df).collect()} == {"ann": 0.12, "bo": None}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("a/x.sql", 1, "from MY_TABLE"), ("a/x.sql", 2, "MYXTABLE " + "z" * 300), ("b/y.sh", 1, r"c:\temp 100%"), ("b/y.sh", 2, None)],
                                 "file_path string, line_num long, line_content string")
