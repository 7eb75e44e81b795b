"""Hand-worked results of dashboard series, user SQL and fragment decoding."""

import struct
from tapwire.plans import sql


def test_resets_by_switch(spark):
    spark.createDataFrame([(1, "s1"), (2, "s2")], "id int, name string").createOrReplaceTempView("switches")
    spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "id int, switch_id int").createOrReplaceTempView("ports")
    spark.createDataFrame(
        [(10, None, "[RST, ACK]", "a"), (None, 11, "[RST]", "b"), (10, None, "[RST]", "a"), (20, None, "[SYN]", "c")],
        "src_port_id int, dst_port_id int, tcp_flags string, source_file string").createOrReplaceTempView("packets")
    assert {tuple(r) for r in sql.run_sql(spark, sql.RESETS_BY_SWITCH).collect()} == {("s1", 3, 2), ("s2", 0, 0)}
