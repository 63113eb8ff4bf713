"""The shared folder when ``spark.checkpoint.dir`` is not set.

The setting cannot be changed in a running session, so the check runs a
separate local session without any Spark defaults file.
"""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
from fieldvisits.session import build_session, shared_folder
spark = build_session("local[1]", "shared-folder-check")
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = shared_folder(spark)
assert first == shared_folder(spark)
spark.range(3).write.parquet(first + "/t")
print(spark.read.parquet(first + "/t").count())
"""


def test_local_session_without_setting_gets_its_own_folder():
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="no-spark-defaults-"))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT], cwd=ROOT, env=env, capture_output=True, text=True, timeout=300
    )
    assert out.returncode == 0, out.stderr[-3000:]
    assert out.stdout.strip().splitlines()[-1] == "3"
