"""End-to-end CLI tests, from input files to written output. All input data is synthetic."""

import re

import numpy as np
import pytest

from tallyplane.cli import QUERIES, main
from tests.helpers import read_output_lines
from tests.odd_tables import listing

pytestmark = pytest.mark.usefixtures("spark")


def test_regression_report_holds_out_the_last_lines_of_the_last_file(spark, tmp_path):
    rng = np.random.RandomState(0)
    design_matrix = np.column_stack([rng.randint(-250, 250, (3000, 2)), np.ones(3000)])
    labels = design_matrix @ [11, -5, 17] + rng.randn(3000)
    lines = [
        f"{n},{x1},{x2},{y}"
        for n, ((x1, x2, _), y) in enumerate(zip(design_matrix, labels))
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join([",x1,x2,y", *lines[:500], "1,n/a,2,3"])
    )
    (tmp_path / "in/b.csv").write_text("\n".join([",x1,x2,y", *lines[500:]]))
    for _ in range(2):
        main(["regression-report", f"{tmp_path}/in", f"{tmp_path}/out"])

    (output_line,) = read_output_lines(tmp_path / "out")
    cv_mse, holdout_mse = re.fullmatch(
        "CV MSE: (.+), validation set MSE: (.+)", output_line
    ).groups()
    weights = np.linalg.lstsq(design_matrix[:2100], labels[:2100])[0]
    assert float(holdout_mse) == pytest.approx(
        np.mean((design_matrix @ weights - labels)[2100:] ** 2)
    )
    assert float(cv_mse) == pytest.approx(
        np.linalg.lstsq(design_matrix, labels)[1][0] / 3000, rel=0.02
    )
    assert spark.read.parquet(f"{tmp_path}/out_rejected").first().line == "1,n/a,2,3"


def test_regression_report_writes_null_mse_for_rank_deficient_input(tmp_path):
    (tmp_path / "in.csv").write_text(",x1,x2,y\n" + "0,1,2,3\n" * 20)
    main(["regression-report", f"{tmp_path}/in.csv", f"{tmp_path}/out"])
    assert read_output_lines(tmp_path / "out") == [
        "CV MSE: null, validation set MSE: null"
    ]


def test_artist_report_writes_table_to_output_directory(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("header\n1,Wolkel,Wolkel,A,A,,folk,5,7,true\n")
    for _ in range(2):
        main(["artist-report", f"{tmp_path}/in.csv", f"{tmp_path}/it's a table"])
    assert re.search(r"most_played *\|NULL *\|Wolkel *\|7", capsys.readouterr().out)
    assert spark.read.parquet(f"{tmp_path}/it's a table").count() == 1


def test_query_writes_result_to_output_path(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "catalogue.top_tags_trimmed",
            sample_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in QUERIES)
    assert all(query.__code__.co_argcount == 2 for query in QUERIES.values())


def test_missing_input_raises_descriptive_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["regression-report"])
    assert "input_path" in capsys.readouterr().err
    with pytest.raises(ValueError, match="needs both an input path"):
        main(["regression-report", "", str(tmp_path)])
    for missing_path in ("nowhere", "*.csv"):
        with pytest.raises(FileNotFoundError, match="no input at"):
            main(["regression-report", f"{tmp_path}/{missing_path}", f"{tmp_path}/out"])


def test_output_does_not_overwrite_input_or_unrelated_files(tmp_path):
    input_file = tmp_path / "in/part-0.csv"
    unrelated_file = tmp_path / "other/notes.txt"
    for path in (input_file, unrelated_file):
        path.parent.mkdir()
        path.write_text(listing(5))
    with pytest.raises(ValueError, match="would replace the input"):
        main(["price-mean", str(input_file), str(input_file.parent)])
    for output_path in (unrelated_file, unrelated_file.parent):
        with pytest.raises(FileExistsError, match="not part of an earlier result"):
            main(["price-mean", str(input_file), str(output_path)])
    assert input_file.exists() and unrelated_file.exists()
