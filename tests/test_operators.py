"""Generic operators on small built rows, odd rows included."""

from collections import Counter

from casebook.operators.features import stratified_folds
from casebook.operators.project import flag_codes, format_report_columns, recode


def test_recode_keep_constant_and_null(spark):
    df = spark.createDataFrame([("m",), ("F",), ("x",), (None,)], "g string")
    m = {"m": "M", "F": "F"}
    keep = [r.g for r in recode(df, "g", m).collect()]
    const = [r.s for r in recode(df, "g", m, default="U", out="s").collect()]
    null = [r.g for r in recode(df, "g", m, default=None).collect()]
    assert keep == ["M", "F", "x", None]
    assert const == ["M", "F", "U", "U"]
    assert null == ["M", "F", None, None]


def test_flag_codes_null_is_zero(spark):
    df = spark.createDataFrame([("RV",), ("RC",), (None,), ("AW",)], "code string")
    got = flag_codes(df, "code", {"revoke": ["RV", "RC"], "warrant": ["AW"]}).collect()
    assert [(r.revoke, r.warrant) for r in got] == [(1, 0), (1, 0), (0, 0), (0, 1)]


def test_format_report_columns(spark):
    df = spark.createDataFrame([("7", 12.5, 1234567.891, -1234.5, 3.14159)],
                               "code string, pct double, big double, money double, dec double")
    r = format_report_columns(df, {"code": ("text", 4), "pct": "percent", "big": "thousands",
                                   "money": "currency", "dec": "decimal"}).first()
    assert (r.code, r.pct, r.big, r.money, r.dec) == ("0007", "12.50%", "1,234,568", "-$1,234.50", "3.14")
    nulls = spark.createDataFrame([(None,)], "pct double")
    assert format_report_columns(nulls, {"pct": "percent"}).first().pct is None


def test_stratified_folds_deal_each_class_in_turn(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(1, 203)]
    df = spark.createDataFrame(rows, "id long, label int")
    got = stratified_folds(df, "label", "id", k=5, buckets=16).collect()
    assert len(got) == len(rows) and len({r.id for r in got}) == len(rows)
    for label in (0, 1):
        sizes = Counter(r.fold for r in got if r.label == label)
        assert set(sizes) == set(range(5))
        assert max(sizes.values()) - min(sizes.values()) <= 1
    # Same result as dealing rows ordered by the seeded hash within each class.
    pdf = df.selectExpr("id", "label", "xxhash64(id, 42) AS h").toPandas()
    want = {}
    for label, part in pdf.groupby("label"):
        for pos, rid in enumerate(part.sort_values(["h", "id"])["id"]):
            want[rid] = pos % 5
    assert {r.id: r.fold for r in got} == want
