from covera.operators.maintenance import accepted_sample


def test_far_bmi_is_rejected(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame([(1, 30, "male", 2790.0, 0, "no", "north"), (2, 30, "male", 27.9, 0, "no", "north")],
                                  "line_no long, age int, sex string, bmi double, children int, smoker string, region string")
    regions = spark.createDataFrame([(1, "north")], "region_id long, nom_region string")
    accepted, rejected = accepted_sample(lines, regions)
    assert [tuple(r) for r in rejected.collect()] == [(1, "imc outside 10-80")]
    assert [r["line_no"] for r in accepted.collect()] == [2]
