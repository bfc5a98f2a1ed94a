"""Erasing students from small made-up tables."""

from edumetry.plans.erasure import erase_students
from edumetry.sources.tables import load, table_path


def test_only_listed_students_go(spark, tmp_path):
    given, first, second = (str(tmp_path / name) for name in ("given", "first", "second"))
    answers = "user_id long, answer_id long"
    tables = {
        "responses": ([(1, 10), (1, 10), (2, 20), (2, 20), (None, 30)], answers), "test_responses": ([(1, 11), (3, 31)], answers),
        "student_meta": ([(1,), (2,)], "user_id long"), "answer_meta": ([(10, "a"), (11, "b"), (20, "c"), (20, "c"), (None, "d"), (99, "e")], "answer_id long, date_answered string"),
        **{name: ([("s1", 1), ("S1", 2), ("s1 ", 3), (None, 4)], "student_id string, seq long") for name in ("interactions", "submissions", "actions")},
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(given, name))
    users, students = spark.createDataFrame([(1,), (1,), (77,)], "user_id long"), spark.createDataFrame([("s1",)], "student_id string")
    report = {r.table_name: (r.rows_before, r.rows_removed, r.rows_kept) for r in erase_students(spark, given, users, students, first).collect()}
    assert report == {"responses": (5, 2, 3), "test_responses": (2, 1, 1), "student_meta": (2, 1, 1), "answer_meta": (6, 2, 4),
                      "interactions": (4, 1, 3), "submissions": (4, 1, 3), "actions": (4, 1, 3)}
    assert sorted(r.seq for r in load(spark, first, "actions").collect()) == [2, 3, 4]
    assert sorted(r.date_answered for r in load(spark, first, "answer_meta").collect()) == ["c", "c", "d", "e"]
    assert {r.rows_removed for r in erase_students(spark, first, users, students, second).collect()} == {0}
