"""Answers and summaries of conversations with repeated and missing turns. All messages are made up for the test."""

from tessera.plans import calls
from tessera.plans.reviews import lexicon_table

TURNS = "conv_id bigint, turn bigint, role string, text string"


def conversations(spark):
    return spark.createDataFrame([
        (1, 1, "user", "Where is the bank?"), (1, 1, "user", "When does it open?"), (1, 2, "assistant", "It opens at nine."),
        (1, None, "user", "Is the bank closed today?"), (1, 3, "user", None), (2, 1, "user", "Where is the bank?"), (2, 1, "user", "Where is the bank?"),
    ], TURNS)


def test_summaries_keep_their_length(spark):
    turns = spark.createDataFrame([(1, 1, "user", f"Sentence number {n} is here.") for n in range(8)] + [(2, 1, "user", "Only one.")] * 3, TURNS)
    found = {r.conv_id: r.summary for r in calls.transcript_analytics(turns, lexicon_table(spark), k=3).collect()}
    assert found[1].count(".") == 3 and found[2] == "Only one."
