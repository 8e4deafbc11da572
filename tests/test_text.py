"""Tab-separated import and export edges."""

from __future__ import annotations

import tempfile

from placelens.sources.text import export_tsv, read_lines, read_points


def test_read_points_declared_schema_and_empty_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Point lines made up for the test: one complete, one with empty fields,
    # one with an unparsable latitude, one with a quote character in the payload.
    lines = ["32.5\t-97.25\tr1\tu1", "\t\tr2\t", "abc\t-97.0\tr3\tu3", '33.0\t-96.5\tr"4\tu4']
    with open(f"{folder}/part-0.tsv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted((tuple(r) for r in read_points(spark, folder).collect()), key=lambda t: t[2])
    assert got == [(33.0, -96.5, 'r"4', "u4"), (32.5, -97.25, "r1", "u1"), (None, None, "r2", None),
                   (None, -97.0, "r3", "u3")]


def test_export_writes_plain_lines_with_null_markers(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/out"
    df = spark.createDataFrame([("k1", '5:[{"Type": 0, "Score": 0.50000}]', 7), ("k2", None, None)],
                               "hashkey string, scores string, brandid bigint")
    export_tsv(df, folder)
    lines = sorted(r["line"] for r in read_lines(spark, folder).collect())
    assert lines == ['k1\t5:[{"Type": 0, "Score": 0.50000}]\t7', "k2\t\\N\t\\N"]


def test_gap_report_ignores_other_countries(spark):
    import datetime

    from placelens.sources.slices import missing_slices
    d = datetime.date(2016, 5, 1)
    src = spark.createDataFrame([("us", d, h) for h in range(24) if h != 5] + [("gb", d, 5), ("us", d, 7)],
                                "cntry string, dt date, hour int")
    gaps = [tuple(r) for r in missing_slices(src, "2016-05-01", "2016-05-02", "us").orderBy("dt", "hour").collect()]
    assert gaps == [("us", d, 5)] + [("us", datetime.date(2016, 5, 2), h) for h in range(24)]
