"""Tables that one application leaves and the next one goes on with."""

import subprocess
import sys
from pathlib import Path

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from tidepool import session
from tidepool.plans import dau
from tidepool.sinks.tables import append_table, create_or_replace_table, replace_table

warehouse, tables, day = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "2")
    .config("spark.sql.warehouse.dir", warehouse)
    .getOrCreate()
)
dau.dau_job(spark, tables, day)
database = session.work_database(spark)
one = spark.createDataFrame([(day, 1)], "folder string, n int")
append_table(one, f"{database}.appended")
replace_table(one, f"{database}.replaced")
replace_table(one, f"{database}.replaced")
create_or_replace_table(spark, f"{database}.emptied", "n int, folder string", ["folder"])
empty = spark.table(f"{database}.emptied").count()
one.select("n", "folder").write.insertInto(f"{database}.emptied")
names = ("dau", "appended", "replaced", "emptied")
print("ROWS", empty, *[spark.table(f"{database}.{name}").count() for name in names])
"""


def run(*arguments: str) -> list[int]:
    root = str(Path(__file__).resolve().parents[1])
    command = [sys.executable, "-c", APPLICATION, *arguments]
    done = subprocess.run(command, cwd=root, capture_output=True, text=True, timeout=300)
    found = [line for line in done.stdout.splitlines() if line.startswith("ROWS")]
    assert found, done.stderr[-3000:]
    return [int(n) for n in found[0].split()[1:]]


def test_a_second_application_appends_to_the_tables_of_the_first(small, tmp_path):
    assert run(str(tmp_path), small, "20240315") == [0, 1, 1, 1, 1]
    assert run(str(tmp_path), small, "20240316") == [0, 2, 2, 1, 1]
