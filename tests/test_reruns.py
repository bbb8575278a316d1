"""Jobs that write must give the same result when run again on the same target."""

from __future__ import annotations

from skyledger.plans import changelog, ingest
from tests.compare import data_dir, normalized_rows


def test_publishing_twice_adds_nothing(spark, tmp_root):
    base = data_dir("sf0.001")
    first = ingest.publish_change_log(spark, base, target=tmp_root + "/topics").count()
    again = ingest.publish_change_log(spark, base, target=tmp_root + "/topics").count()
    assert first == again > 0


def test_merging_current_tables_twice_is_stable(spark, tmp_root):
    base = data_dir("sf0.001")
    a = changelog.cdc_merge_current_tables(spark, base, target=tmp_root + "/current").toPandas()
    client_a = changelog.current_table(spark, tmp_root + "/current", "Client").toPandas()
    b = changelog.cdc_merge_current_tables(spark, base, target=tmp_root + "/current").toPandas()
    client_b = changelog.current_table(spark, tmp_root + "/current", "Client").toPandas()
    assert normalized_rows(a) == normalized_rows(b)
    assert normalized_rows(client_a) == normalized_rows(client_b)
