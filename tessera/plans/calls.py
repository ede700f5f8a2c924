"""Call analytics over transcribed speaker turns, and document categories copied to chunks.

A call is a conversation's turns in order. Its text is assembled with one ordered
aggregation per conversation; its sentiment is the mean lexicon weight of all its
words, computed from per-turn words without building the text first; its summary is
the extractive group summary used for reviews, with turns as the units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import terms
from tessera.plans.reviews import DEFAULT_LEXICON, bounded_broadcast, classify, lexicon_table, summarize_groups
from tessera.plans.search import chunk_corpus
from tessera.sources.tables import read_table

# Sentiment bands: below -0.3 negative, above 0.3 positive, otherwise neutral.
BAND_BOUND = 0.3


def call_text(turns: DataFrame) -> DataFrame:
    """Per conversation: number of turns and the text ``role: text`` of each turn, in order."""
    line = F.concat_ws(": ", F.col("role"), F.coalesce(F.col("text"), F.lit("")))
    return (turns.groupBy("conv_id")
            .agg(F.count(F.lit(1)).alias("turns"),
                 F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("_line")))).alias("_t"))
            .select("conv_id", "turns", F.array_join(F.transform("_t", lambda t: t["_line"]), "\n").alias("call_text")))


def call_sentiment(turns: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per conversation: mean weight of its lexicon words (0 without matches) and its band."""
    words = turns.select("conv_id", F.explode(terms("text")).alias("term"))
    lex = bounded_broadcast(lexicon.select(F.lower("term").alias("term"), "weight"))
    scored = words.join(lex, "term").groupBy("conv_id").agg(F.avg("weight").alias("_s"))
    score = F.coalesce(F.round("_s", 9), F.lit(0.0))
    return (turns.select("conv_id").distinct().join(scored, "conv_id", "left")
            .select("conv_id", score.alias("score"),
                    F.when(score < -BAND_BOUND, "negative").when(score > BAND_BOUND, "positive")
                    .otherwise("neutral").alias("band")))


def transcript_analytics(turns: DataFrame, lexicon: DataFrame, k: int = 3) -> DataFrame:
    """Call text, sentiment score and band, and a ``k``-sentence summary per conversation."""
    units = turns.select("conv_id", F.col("turn").alias("review_id"), F.col("text").alias("review_text"))
    summary = summarize_groups(units, "conv_id", "review_text", k).select("conv_id", "summary")
    return (call_text(turns).join(call_sentiment(turns, lexicon), "conv_id")
            .join(summary, "conv_id", "left")
            .select("conv_id", "turns", "call_text", "score", "band", "summary"))


def transcript_analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text, sentiment and summary of every conversation."""
    return transcript_analytics(read_table(spark, tables_dir, "conversations"), lexicon_table(spark))


# Document categories: (label, description listing the words that signal it).
DOCUMENT_LABELS = [
    ("finance", "bank account credit loan payment money price cost invoice tax banco cuenta crédito pago dinero"),
    ("legal", "license copyright rights agreement contract terms law licencia derechos contrato ley"),
    ("technology", "software data computer code system network server datos sistema código red"),
    ("health", "health medical doctor patient hospital care salud médico paciente"),
]


def chunk_categories(docs: DataFrame, labels: DataFrame, size: int = 1800, overlap: int = 250) -> DataFrame:
    """Chunks of every document, each with its document's category.

    A document is classified once, from its first line (its title) and its first chunk;
    the label is then joined to all its chunks, so long documents are classified by the
    same text however many chunks they have.
    """
    chunks = chunk_corpus(docs, size, overlap)
    heads = (chunks.filter(F.col("chunk_index") == 0)
             .join(docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n").getItem(0).alias("title")),
                   "doc_id")
             .select(F.col("doc_id").alias("review_id"),
                     F.concat_ws("\n", "title", "chunk").alias("review_text")))
    label = classify(heads, labels).select(F.col("review_id").alias("doc_id"), F.get("labels", 0).alias("label"))
    return chunks.join(label, "doc_id", "left").select("doc_id", "chunk_index", "chunk", "label")


def chunk_categorize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document chunk with the category of its document."""
    from tessera.plans.reviews import labels_table
    return chunk_categories(read_table(spark, tables_dir, "documents"), labels_table(spark, DOCUMENT_LABELS))


TRANSCRIPT_CALLS_SQL = """
WITH lex(term, weight) AS (VALUES {lexicon}),
w AS (SELECT conv_id, unnest(list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^\\p{{L}}\\p{{N}}]+'),
                                         lambda x: x <> '')) AS term FROM conversations),
s AS (SELECT conv_id, round(avg(weight), 9) AS s FROM w JOIN lex USING (term) GROUP BY conv_id),
t AS (SELECT conv_id, count(*) AS turns,
             string_agg(concat_ws(': ', role, coalesce(text, '')), '\n'
                        ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS call_text
      FROM conversations GROUP BY conv_id)
SELECT t.conv_id, t.turns, t.call_text, coalesce(s.s, 0.0) AS score,
       CASE WHEN coalesce(s.s, 0.0) < -0.3 THEN 'negative' WHEN coalesce(s.s, 0.0) > 0.3 THEN 'positive'
            ELSE 'neutral' END AS band
FROM t LEFT JOIN s USING (conv_id)""".format(
    lexicon=", ".join(f"('{t}', {w})" for t, w in sorted(dict(DEFAULT_LEXICON).items())))
