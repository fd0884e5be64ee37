"""Tables of many small partition folders."""

import glob

from starlane.sources.sinks import replace_table


def test_many_folders_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(400).selectExpr("id", "id % 200 AS folder")
    stored = replace_table(rows, "many_folders", str(tmp_path), ["folder"], many_folders=True)
    tasks = {file.rsplit("/part-", 1)[1][:5] for file in glob.glob(f"{tmp_path}/many_folders/*/*/part-*")}
    assert len(tasks) > 4
    assert len(glob.glob(f"{tmp_path}/many_folders/*/folder=*")) == 200
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
    assert spark.table("many_folders").count() == 400
