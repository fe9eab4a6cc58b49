"""Spark session setup for tests."""

from abiloom.session import build_session


def start_session(checkpoint_dir):
    """Start a local Spark session that retries failed tasks once and uses a time zone far from UTC."""
    spark = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark
