"""Readers whose parsing runs in Python on executors work when the executors
cannot import this package (a fresh process in another working folder)."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent("""
    import io, os, sys, zipfile
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    from flowmart.sources import archives, csv_tree
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    root = {root!r}
    os.makedirs(os.path.join(root, "tree", "2000"))
    with open(os.path.join(root, "tree", "2000", "a.csv"), "w") as fh:
        fh.write('coub,number\\n"BRA","5"\\n')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("x.csv", 'coub\\n"PRT"\\n')
    os.makedirs(os.path.join(root, "zips"))
    with open(os.path.join(root, "zips", "1.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    tree = csv_tree.read_period_csvs(spark, os.path.join(root, "tree")).collect()
    zipped = archives.read_zipped_csvs(spark, os.path.join(root, "zips"), ["coub"]).collect()
    print("OK", tree[0]["coub"], zipped[0]["coub"])
""")


def test_readers_run_where_the_package_is_not_installed():
    work = tempfile.mkdtemp(prefix="flowmart-ship-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO, root=os.path.join(work, "data"))],
        cwd=work, env=env, capture_output=True, text=True, timeout=600)
    assert "OK BRA PRT" in result.stdout, result.stderr[-2000:]
