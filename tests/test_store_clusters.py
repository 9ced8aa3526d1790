"""Store clusters: shaped by real stores, joined by all."""

from orderlake.operators.forecasting import cluster_stores


def test_tiny_stores_get_no_cluster_of_their_own(spark):
    # Made-up shares: two kinds of store, and one name that was typed by hand once.
    rows = [("UK", str(i), 100 + i, 1.0 - i / 1000, i / 1000) for i in range(5)]
    rows += [("USA", str(i), 100 + i, i / 1000, 1.0 - i / 1000) for i in range(5)]
    rows += [("U.K.", "1", 1, 5.0, 0.0)]
    features = spark.createDataFrame(rows, "Country string, StoreID string, orders long, item_1 double, hour_0 double")
    found = {(r.Country, r.StoreID): r.cluster for r in cluster_stores(features, k=2).collect()}
    assert len(found) == len(rows)
    assert {c for (country, _), c in found.items() if country != "USA"} == {found["UK", "0"]}
    assert {c for (country, _), c in found.items() if country == "USA"} == {1 - found["UK", "0"]}
