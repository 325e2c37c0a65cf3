"""Components of long chains, stars and odd links."""

from sensorlake.operators.graph import connected_components, serial_email_components


def test_long_chain_settles_in_one_component(spark):
    links = spark.range(1000).selectExpr("(id * 7919) % 1009 a", "((id + 1) * 7919) % 1009 b")
    rows = connected_components(links, "a", "b").collect()
    assert len(rows) == 1001 and len({r.component for r in rows}) == 1
    assert rows[0].component == min(r.node for r in rows)


def test_odd_links_add_nothing(spark):
    links = spark.createDataFrame([(1, 1), (2, None), (3, 4), (4, 3), (3, 4)], "a int, b int")
    rows = {(r.node, r.component) for r in connected_components(links, "a", "b").collect()}
    assert rows == {(3, 3), (4, 3)}


def test_chain_of_serials_over_shared_emails(spark):
    links = spark.range(600).selectExpr(
        "format_string('%04d', id div 2 + id % 2) serialnumber", "format_string('m%04d', id div 2) email"
    )
    rows = serial_email_components(links).collect()
    assert {(r.cluster_id, r.cluster_size) for r in rows} == {("0000", 301)} and len(rows) == 301
