"""CSV exports are read with the caller's options."""

import pytest

from riskframe.sources.files import read_applicant_csv, read_csv
from riskframe.sources.tables import BORROWER_COLUMNS


def test_usual_and_own_options(spark, tmp_path):
    # Rows made up for the test.
    (tmp_path / "a.csv").write_text('id,text\n1,"a ""b"", \\ c\nnext"\n2,\n3,""\n4, x \n')
    rows = {r.id: r.text for r in read_csv(spark, str(tmp_path / "a.csv"), "id int, text string").collect()}
    assert rows == {1: 'a "b", \\ c\nnext', 2: None, 3: None, 4: " x "}
    (tmp_path / "b.csv").write_text("1|-|'a|b'\n2|7|-\n")
    marked = read_csv(spark, str(tmp_path / "a.csv"), "id int, text string", nullValue="?").collect()
    assert {r.id: r.text for r in marked if r.id in (2, 3)} == {2: None, 3: ""}
    own = {"header": False, "sep": "|", "quote": "'", "nullValue": "-"}
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "b.csv"), "id int, n int, text string", **own).collect()] == [(1, None, "a|b"), (2, 7, None)]
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "none.csv"), "id int")


def test_applicant_export_with_semicolons(spark, tmp_path):
    lines = [";".join(["", *BORROWER_COLUMNS[1:]]), ";".join(["1", "0", "0.5", "42", *["NA"] * 8])]
    (tmp_path / "c.csv").write_text("\n".join(lines) + "\n")
    row = read_applicant_csv(spark, str(tmp_path / "c.csv"), sep=";").first()
    assert (row.applicant_id, row.age, row.dependents) == (1, 42, None)
