"""Name matching, event resolution and reconciliation on people made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.functions.names import given_name_variants, name_variants, surname_variants
from casebook.plans import linkage as L

D = dt.date
EPISODE = ("id_pp_person long, id_episode long, nm_person_last string, nm_person_first string, nm_person_middle string, dt_child_birth date, "
           "gender string, dt_enter_care date, dt_exit_care date, rpt_fiscal_yr int, rpt_qtr int")


def episode(person, episode, last, first, born=D(2010, 1, 1), entered=D(2020, 1, 1), left=None, gender="F", year=2020, quarter=2):
    return person, episode, last, first, None, born, gender, entered, left, year, quarter


def reply(name, status, last_cont, line, born="2010-01-01", doe="01/05/2020", located="", cleared=""):
    fields = [name, name, born, "", "", "", doe, last_cont, "", "", "", "TRAVIS", "", "", status, located, cleared]
    return "f1", line, ":".join(fields) + ":"


@pytest.fixture(scope="module")
def episodes(spark):
    return spark.createDataFrame([
        episode(1, 10, "Doe", "Ann", left=D(2020, 6, 30)), episode(1, 11, "Doe", "Ann", entered=D(2020, 9, 1)),
        episode(2, 20, "De La Roe", "Bo Jo"), episode(3, 30, "Poe", "Cy", born=D(2002, 1, 1))], EPISODE)


def events(spark, episodes, *replies, start="2020-01-01", end="2020-12-31"):
    feed, rejected = L.parse_locate_feed(spark.createDataFrame([("f1", 1, "header"), *replies], "file_name string, line_no long, line string"))
    assert rejected.isEmpty()
    return L.resolve_events(feed, episodes, start, end)


def test_variants_of_one_name(spark):
    df = spark.createDataFrame([("DE LA CRUZ-O'NEIL", "MARY-JO ANN"), ("-", "AL"), (None, "ANN")], "l string, f string")
    surnames = [sorted(r[0]) if r[0] else r[0] for r in df.select(surname_variants(F.col("l"))).collect()]
    assert surnames[0] == sorted(["DELACRUZONEIL", "DELACRUZ", "ONEIL", "CRUZONEIL"]) and surnames[1] == []
    given = [sorted(r[0]) for r in df.select(given_name_variants(F.col("f"))).collect()]
    assert given[:2] == [sorted(["MARYJOANN", "MARY", "JOANN", "MARYJO", "ANN"]), []]
    pairs = name_variants(df, "f", "l").select("last_variant", "first_variant")
    assert pairs.count() == pairs.distinct().count() == 4 * 5


def test_feed_name_meets_roster_name_without_spaces(spark, episodes):
    feed, _ = L.parse_locate_feed(spark.createDataFrame([
        reply("DE LA ROE,BO JO", "ACTV", "01/06/2020", 2), reply("NOBODY,AT ALL", "ACTV", "01/06/2020", 3),
        reply("DOE,ANN", "ACTV", "01/06/2020", 4)], "file_name string, line_no long, line string"))
    got = L.link_feed(feed, episodes).select("line_no", "id_pp_person", "matched").orderBy("line_no")
    # Two episodes of one child are one match.
    assert [tuple(r) for r in got.collect()] == [(2, 2, True), (3, None, False), (4, 1, True)]


def test_one_event_per_child_from_its_latest_contact(spark, episodes):
    got = events(spark, episodes, reply("DOE,ANN", "CANC", "02/01/2020", 2, cleared="02/03/2020"),
                 reply("DOE,ANN", "LOC", "02/01/2020", 3, located="02/02/2020"), reply("DOE,ANN", "ACTV", "01/10/2020", 4)).collect()
    assert [(r.id_pp_person, r.last_cont, r.sts, r.id_episode, r.comb_date) for r in got] == [(1, D(2020, 2, 1), "LOC", 10, D(2020, 2, 2))]


def test_the_episode_that_holds_the_event_is_chosen(spark, episodes):
    got = events(spark, episodes, reply("DOE,ANN", "ACTV", "10/01/2020", 2)).collect()
    assert [(r.id_pp_person, r.id_episode) for r in got] == [(1, 11)]


@pytest.mark.parametrize("line", [
    reply("POE,CY", "ACTV", "02/01/2020", 2, born="2002-01-01", doe="01/01/2020"),   # the 18th birthday
    reply("DOE,ANN", "ACTV", "08/01/2020", 2),                                       # between two episodes
    reply("DOE,ANN", "LOC", "02/01/2020", 2, located="02/15/2020"),                  # settled before the period
    reply("NOBODY,AT ALL", "ACTV", "02/01/2020", 2)])
def test_events_outside_age_care_period_or_roster_are_left_out(spark, episodes, line):
    assert events(spark, episodes, line, start="2020-03-01").isEmpty()


def test_an_unsettled_earlier_event_is_still_open_in_the_period(spark, episodes):
    assert events(spark, episodes, reply("DOE,ANN", "ACTV", "02/01/2020", 2), start="2020-03-01").count() == 1


def test_reconciliation_finds_what_either_side_lacks(spark):
    found = spark.createDataFrame([(1, "ACTV "), (2, "LOC"), (3, "ACTV")], "id_pp_person long, sts string")
    register = spark.createDataFrame([(1, None, "TMC"), (2, None, "tmc "), (4, None, None), (5, D(2020, 1, 1), "TMC"), (6, None, "CLOSED"), (None, None, "PMC")],
                                     "id_pp_person long, dt_recovered date, legal_status string")
    persons = spark.createDataFrame([(3, 1, "bexar"), (3, 2, " travis ")], "id_pp_person long, id_episode long, cd_legal_cnty string")
    counties = spark.createDataFrame([("Travis", "7"), ("Bexar", "8")], "cnty_name string, region string")
    got = L.reconcile(found, register, persons, counties)
    assert sorted((r.output, r.id_pp_person or 0) for r in got.collect()) == [
        ("all_events", 1), ("all_events", 2), ("all_events", 3), ("not_in_register", 3),
        ("register_not_active", 0), ("register_not_active", 2), ("register_not_active", 4)]
    assert [(r.county, r.region) for r in got.where("output = 'not_in_register'").collect()] == [("TRAVIS", "7")]


def test_match_extract_has_one_line_per_variant_of_complete_rows(spark):
    rows = spark.createDataFrame([
        episode(1, 11, "Doe-Roe", "Ann", left=None), episode(1, 10, "Doe-Roe", "Ann", left=D(2020, 2, 1)), episode(2, 20, "Poe", "Cy", gender="x"),
        episode(3, 30, "Poe", " "), episode(4, 40, "Poe", "Max", quarter=3), episode(5, 50, "Längersdorf-Oberhausen", "Maximilian", gender="x")], EPISODE)
    extract, roster = L.build_match_extract(rows, 2020, 2)
    names = {(r.name, r.sex) for r in extract.collect()}
    assert {("DOEROE,ANN", "F"), ("DOE,ANN", "F"), ("ROE,ANN", "F"), ("LANGERSDORFOBERHAUSEN,MAXIMILI", "U")} <= names and len(names) == 6
    assert sorted((r.person_id, r.exited_care) for r in roster.collect() if r.person_id == 1) == [(1, D(2020, 2, 1))]
