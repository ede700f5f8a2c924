"""Catalog entries against counts computed directly in Python."""

from tessera.plans.governance import catalog_descriptions


def test_catalog_counts_samples_and_rollup(spark):
    # made-up rows with nulls, a repeated value and a column that is all null
    rows = [(1, "a", None), (2, "b", None), (3, "b", None), (4, None, None), (5, "c", None)]
    df = spark.createDataFrame(rows, "id int, tag string, empty double")
    out = {(r.level, r.column_name): r for r in catalog_descriptions({"t": df}, samples=2).collect()}
    tag = out[("column", "tag")]
    assert (tag.rows, tag.nulls, tag.distinct_values, tag.sample_values) == (5, 1, 3, ["a", "b"])
    assert tag.data_type == "string"
    ident = out[("column", "id")]
    assert (ident.nulls, ident.distinct_values, ident.sample_values) == (0, 5, ["1", "2"])
    empty = out[("column", "empty")]
    assert (empty.rows, empty.nulls, empty.distinct_values, empty.sample_values) == (5, 5, 0, [])
    table = out[("table", None)]
    assert table.rows == 5 and table.description == "Table t has 5 rows and 3 columns: empty, id, tag."
    assert tag.description == "Column tag of t holds string values: 5 rows, 1 nulls, 3 distinct; for example a, b."
