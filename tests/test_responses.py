"""Typed fields and label scores from made-up model answers."""

from tessera.functions.responses import label_scores, structured_fields


def test_structured_fields_type_and_flag(spark):
    # made-up answers: complete, missing a field, wrong type, not JSON, null
    rows = [(1, '{"name": "Ana", "amount": 12.5, "due": "2024-02-01"}'), (2, '{"name": "Luis"}'),
            (3, '{"name": "Eva", "amount": "lots"}'), (4, "not json"), (5, None)]
    df = spark.createDataFrame(rows, "id int, answer string")
    out = {r.id: r for r in structured_fields(df, "answer", "name string, amount double, due date",
                                              required=["name", "amount"]).collect()}
    assert (out[1].name, out[1].amount, str(out[1].due), out[1].missing_fields) == ("Ana", 12.5, "2024-02-01", [])
    assert out[2].missing_fields == ["amount"]
    assert out[3].amount is None and out[3].missing_fields == ["amount"]
    assert out[4].missing_fields == ["name", "amount"]
    assert out[5].missing_fields == ["name", "amount"]


def test_label_scores_map_labels_in_any_case(spark):
    # made-up answers with mixed case, padding and an unknown label
    rows = [(1, '{"Overall": "Very Positive", "cost": " negative ", "quality": "MIXED", "delivery": "great"}'),
            (2, "{}"), (3, "broken")]
    df = spark.createDataFrame(rows, "id int, answer string")
    out = {r.id: r for r in label_scores(df, "answer", ["overall", "cost", "quality", "delivery"]).collect()}
    assert (out[1].overall_score, out[1].cost_score, out[1].quality_score, out[1].delivery_score) == (5, 2, 3, None)
    assert out[2].overall_score is None and out[3].cost_score is None
