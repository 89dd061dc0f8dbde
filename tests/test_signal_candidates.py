"""Types proposed for wire names that the catalog lacks, worked out by hand."""

from wattrail.plans.quality import signal_candidates


def test_signal_candidates(spark, tmp_path):
    logged = {
        "flag": ["true"] * 19 + ["false", None],
        "seats": [" 4 ", "-2", "+7", "4"] * 5 + ["x"],
        "pressure": ["1", "2.5", "1e3", " 7 "],
        "gear": ["first"] * 50 + ["second"] * 49 + ["no gear"],
        "notes": ["a b", "", "c d"],
        "mixed": ["1"] * 94 + ["word"] * 3 + ["two words"] * 3,
        "silent": [None, None],
        "odometer": ["1"],
        "odometer ": ["1"],
    }
    rows = [(f"car{i % 2}", name, value, "f") for name, values in logged.items() for i, value in enumerate(values)]
    spark.createDataFrame(rows, "vehicle_id string, signal string, value string, source_file string").selectExpr(
        "vehicle_id", "timestamp'2025-03-01' as event_time", "signal", "value", "source_file").write.parquet(f"{tmp_path}/signal_events.parquet")
    found = {r["wire_name"]: tuple(r)[1:] for r in signal_candidates(spark, str(tmp_path)).collect()}
    assert found == {
        "flag": (2, 20, "BooleanTable", None, None, None),
        "seats": (2, 21, "IntegerTable", None, -2.0, 7.0),
        "pressure": (2, 4, "FloatTable", None, 1.0, 1000.0),
        "gear": (2, 100, "EnumTable", ["first", "second"], None, None),
        "notes": (2, 3, "StringTable", None, None, None),
        "mixed": (2, 100, "EnumTable", ["1", "word"], None, None),
        "silent": (2, 0, None, None, None, None),
        "odometer ": (1, 1, "IntegerTable", None, 1.0, 1.0),
    }
