"""Text operators run where executors cannot import this package."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession, functions as F
from flowmart.llm import fingerprints, near_duplicates, page_text
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {work!r}).getOrCreate()
docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six ")], "doc_id int, text string")
prints = docs.select(fingerprints.fingerprint(F.col("text"))).distinct().count()
classes = near_duplicates.duplicate_classes(docs).select("class_id").distinct().count()
pages = spark.createDataFrame([(1, "http://a/b", "<html><body><p>text</p></body></html>")], "page_id int, url string, html string")
print("FOUND", prints, classes, page_text.main_texts(pages).first()["text"])
"""


def test_operators_run_where_the_package_is_not_installed():
    work = tempfile.mkdtemp(prefix="flowmart-ship-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO, work=work)], cwd=work, env=env,
                            capture_output=True, text=True, timeout=600)
    assert "FOUND 1 1 text" in result.stdout, result.stderr[-2000:]
