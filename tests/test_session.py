"""Where jobs write: the configured shared folder, or a scratch folder on a local master only."""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_local_session_without_settings_gets_one_scratch_folder(tmp_path, sf0001):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        from gigscope.session import ensure_checkpoint_dir, work_root
        from gigscope.plans import ingest
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.ui.showConsoleProgress", "false").getOrCreate())
        first = work_root(spark)
        ensure_checkpoint_dir(spark)
        assert work_root(spark) == first, (first, work_root(spark))
        assert ingest.build_genre_dictionary(spark, {sf0001!r}).count() > 0
        print("ROOT", first)
    """)
    empty_conf = tmp_path / "conf"
    empty_conf.mkdir()
    env = {**os.environ, "SPARK_CONF_DIR": str(empty_conf)}
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ROOT /" in out.stdout
