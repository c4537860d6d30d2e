"""Temporary Spark session config overrides for tests."""

import contextlib

from microtome.operators.joins import BROADCAST_SETTING, HOT_KEY_SETTING
from microtome.operators.upserts import SMALL_TABLE_SETTING

# Force small tables through the large-table code paths, and use a time zone far from UTC.
LARGE_SCALE_SETTINGS = {
    BROADCAST_SETTING: "0",
    HOT_KEY_SETTING: "3",
    SMALL_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextlib.contextmanager
def configured(spark, settings):
    with contextlib.ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
