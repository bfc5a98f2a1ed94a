"""Typed tables from CSV files, byte for byte; all file contents are made up for the tests."""

import pytest

from edumetry.sources.csv_import import import_csv_tables, read_csv_table
from edumetry.sources.scans import MissingColumnsError

SCHEMA = "question_id long, subject_ids string, share double"
ODD_TEXTS = ['say "hi", twice', "back\\slash\\", '\\"', "two\nlines", "\r\nx\r\n", "  padded\t", "NULL", "", None, "½ − π \U0001f600", "null", ",", "'"]


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


def quoted(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def test_texts_survive_unchanged(spark, tmp_path):
    rows = "".join(f"{quoted(text)},{k},{k}.5\n" for k, text in enumerate(ODD_TEXTS))
    path = write(tmp_path / "t.csv", "\ufeffSubjectId,QuestionId,Share\n" + rows + 'plain text ,99,\n"",100,1e-3\n')
    found = {r.question_id: r for r in read_csv_table(spark, path, "t", SCHEMA).collect()}
    assert [found[k].subject_ids for k in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert (found[99].subject_ids, found[99].share, found[100].subject_ids, found[100].share) == ("plain text ", None, "", 0.001)


def test_columns_are_found_by_header(spark, tmp_path):
    path = write(tmp_path / "t.csv", "other,b_value,question_id\r\nx,7,1\r\ny,,2\r\n")
    table = read_csv_table(spark, path, "t", "question_id long, b_value int")
    assert table.dtypes == [("question_id", "bigint"), ("b_value", "int")]
    assert sorted(map(tuple, table.collect())) == [(1, 7), (2, None)]


def test_missing_columns_are_all_named(spark, tmp_path):
    path = write(tmp_path / "t.csv", "question_id\n1\n")
    with pytest.raises(MissingColumnsError, match="t is missing required columns: subject_ids, share"):
        read_csv_table(spark, path, "t", SCHEMA)


@pytest.mark.parametrize("value", ["seven", "NULL", "7.5", '""', "99999999999"])
def test_text_in_a_number_column_fails(spark, tmp_path, value):
    write(tmp_path / "t.csv", f"a,b\n1,2\n3,{value}\n")
    with pytest.raises(Exception, match=r"t\.b holds text that is not a number"):
        import_csv_tables(spark, str(tmp_path), str(tmp_path / "out"), {"t": "a long, b int"})


def test_rows_of_the_wrong_length_fail(spark, tmp_path):
    path = write(tmp_path / "t.csv", "a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_csv_table(spark, path, "t", "a long, b int").collect()


def test_folder_of_files_and_report(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    write(tmp_path / "t.csv" / "1.csv", '\ufeffa,b\n1,x\n1,"X"\n,x\n')
    write(tmp_path / "t.csv" / "2.csv", '\ufeffa,b\n1,x\n2,""\n')
    write(tmp_path / "u.csv", "a\n")
    report = import_csv_tables(spark, str(tmp_path), str(tmp_path / "out"), {"t": "a long, b string", "u": "a int"})
    assert sorted(map(tuple, report.collect())) == [("t", "a", 5, 1, 2), ("t", "b", 5, 0, 3), ("u", "a", 0, 0, 0)]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "t.parquet")).dropna().collect())) == [(1, "X"), (1, "x"), (1, "x"), (2, "")]
