"""Readers and writers of plain-text inputs and outputs, on small rows built here."""

from __future__ import annotations

import glob
import os
import tempfile

import numpy as np
import pytest

from amity.plans.preparation import kmeans_from_vector_files
from amity.sources.sinks import write_centers, write_csv, write_report
from amity.sources.text import parse_lines, read_center_file, read_delimited
from amity.sources import schemas
from tests.test_fits_brute_force import assign, brute_fit


def test_parse_lines_reasons(spark):
    lines = ["1,2,3", " 4 , 5.5 ,-6\r", "x,y,z", "", "   ", "1,2", "1,2,3,4", "n/a,1,2", "NaN,1,2",
             "1;2;3", "7,8,9\r\r", "+1.0,2,3", ".5,1,1", "1,,2"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id INT, line STRING")
    got = {r["id"]: (r["reason"], r["x"], r["y"], r["z"]) for r in parse_lines(df).collect()}
    assert got[0] == (None, 1.0, 2.0, 3.0)
    assert got[1] == (None, 4.0, 5.5, -6.0)
    assert got[2][0] == "not_a_number"
    assert got[3][0] == "blank" and got[4][0] == "blank"
    assert got[5][0] == "field_count" and got[6][0] == "field_count" and got[9][0] == "field_count"
    assert got[7][0] == "not_a_number" and got[8][0] == "not_a_number"
    assert got[10][0] == "not_a_number", "only one trailing carriage return is removed"
    assert got[11] == (None, 1.0, 2.0, 3.0)
    assert got[12][0] == "not_a_number" and got[13][0] == "not_a_number"


def test_text_survives_a_round_trip(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    # Made-up profile rows for the test.
    rows = [(1, "MS ", 'a "b" \\" c\\', 3, None), (2, None, None, None, None), (3, " é\t", '"', 7, "#x"), (None, "'", "\\N", 0, "BS")]
    df = spark.createDataFrame([*rows, (4, "", "a,b\r\nc", 1, "null")], schemas.PROFILES)
    write_csv(df.coalesce(1), f"{out}/t")
    text = "".join(open(p, newline="").read() for p in glob.glob(f"{out}/t/*.txt"))
    assert text.splitlines()[1] == "2,,,," and text.endswith("4,,a b  c,1,null\n")
    got = [tuple(r) for r in read_delimited(spark, f"{out}/t", schemas.PROFILES).collect()]
    assert sorted(got, key=str) == sorted([*rows, (4, None, "a b  c", 1, "null")], key=str)


def test_kmeans_over_files_of_long_vectors(spark):
    out = tempfile.mkdtemp(prefix="vectors-")
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(300, 20)), 6) + 10 * (np.arange(300) % 3)[:, None]
    points[7] = points[4] = 1e-7
    seeds = points[:4]
    os.mkdir(f"{out}/points")
    for part in range(3):
        with open(f"{out}/points/{part}.csv", "w") as fh:
            fh.writelines(" , ".join(map(str, p)) + "\r\n" for p in points[part::3].tolist())
    with open(f"{out}/seeds.csv", "w") as fh:
        fh.writelines(",".join(map(str, s)) + "\n" for s in seeds.tolist())
    got = kmeans_from_vector_files(spark, f"{out}/points", f"{out}/seeds.csv", f"{out}/result").toPandas()
    history, converged = brute_fit(points, seeds, lambda m: m.mean(axis=0), 10, 0.05)
    found = got.pivot(index="cluster_id", columns="position", values="value").to_numpy()
    assert np.allclose(found, history[-1][1]) and set(got["iterations"]) == {len(history)}
    assert set(got["converged"]) == {converged} and got.groupby("cluster_id")["n_points"].first().sum() == 300
    labelled = [r[0].split("\t") for r in spark.read.text(f"{out}/result/labelled").collect()]
    vectors = np.array([[float(v) for v in line.split(",")] for _, line in labelled])
    assert [int(i) for i, _ in labelled] == assign(vectors, found).tolist() and len(labelled) == 300


@pytest.mark.parametrize("line", ["1,2", "1,2,x", "1,,3", "", "1,2,NaN"])
def test_a_ragged_line_gives_a_clear_error(spark, line):
    out = tempfile.mkdtemp(prefix="ragged-")
    with open(f"{out}/seeds.csv", "w") as fh:
        fh.write("1,2,3\n4,5,6\n")
    with open(f"{out}/points.csv", "w") as fh:
        fh.write(f"1,2,3\n{line}\n")
    with pytest.raises(Exception, match="expected 3 comma-separated numbers in .*points.csv, found: " + line):
        kmeans_from_vector_files(spark, f"{out}/points.csv", f"{out}/seeds.csv", f"{out}/result")


def test_centre_file_round_trip(spark):
    out = tempfile.mkdtemp(prefix="centres-")
    centres = spark.createDataFrame([(1, 4.5, 6.0, 7.25), (0, 1.0, 2.0, 3.0)],
                                    "cluster_id INT, x DOUBLE, y DOUBLE, z DOUBLE")
    write_centers(centres, f"{out}/c", ["x", "y", "z"])
    assert read_center_file(spark, f"{out}/c") == [[1.0, 2.0, 3.0], [4.5, 6.0, 7.25]]
    write_report(centres, f"{out}/r", ["x", "y", "z"], "Centroid", True, 3)
    text = spark.read.text(f"{out}/r").collect()
    assert [r[0] for r in text] == ["Converged after 3 iterations.", "", "Final centroids:",
                                    "Centroid 0: 1.0,2.0,3.0", "Centroid 1: 4.5,6.0,7.25"]


def test_delimited_reader_is_positional_and_permissive(spark):
    out = tempfile.mkdtemp(prefix="delim-")
    # Made-up profile rows for the test, with a quote, an extra field and a short row.
    with open(f"{out}/profiles.csv", "w") as fh:
        fh.write('1,ana,nurse,5,MS\n2,bo,"pilot,x",7,BS,extra\n3,cy\n')
    rows = read_delimited(spark, f"{out}/profiles.csv", schemas.PROFILES).orderBy("page_id").collect()
    assert rows[0]["highest_edu"] == "MS"
    assert rows[1]["occupation"] == '"pilot'
    assert rows[2]["occupation"] is None
