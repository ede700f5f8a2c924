"""Food-truck review analytics: ratings, lexicon sentiment, redaction, language routing,
extractive summaries and label classification.

Text work is done with JVM expressions (split, regexp, higher-order functions) and joins
against small caller tables (lexicon, labels, language profiles) that are broadcast only
after their row count is checked. Per-truck work is aggregation, so a truck with a very
large share of reviews is reduced map-side. Where a language model would answer (the
translation of routed reviews), the job takes a caller's function and applies it with
``mapInPandas`` to distinct texts only.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import terms
from tessera.sources.tables import read_table

MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Reviews, rated reviews, mean rating and positive / negative counts per truck."""
    return (reviews.groupBy("truck_name")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
                 F.avg("rating").alias("mean_rating"), F.count_if(F.col("rating") >= 4).alias("positive"),
                 F.count_if(F.col("rating") <= 2).alias("negative"))
            .withColumn("positive_pct", F.try_divide(100.0 * F.col("positive"), F.col("rated"))))


# Default sentiment lexicon (term, weight in [-1, 1]) for Spanish, English and French reviews.
DEFAULT_LEXICON = [
    ("deliciosa", 1.0), ("delicioso", 1.0), ("excelente", 1.0), ("rapido", 0.5), ("amable", 0.7),
    ("justo", 0.4), ("volvere", 0.8), ("recomiendo", 0.8), ("buena", 0.6), ("bueno", 0.6), ("bien", 0.3),
    ("fria", -0.7), ("frio", -0.7), ("caro", -0.6), ("higiene", -0.4), ("larga", -0.3), ("mala", -0.8),
    ("malo", -0.8), ("tarde", -0.5), ("nunca", -0.6), ("poca", -0.4),
    ("delicious", 1.0), ("great", 0.8), ("excellent", 1.0), ("friendly", 0.7), ("fast", 0.5), ("fair", 0.4),
    ("definitely", 0.3), ("good", 0.6), ("cold", -0.7), ("expensive", -0.6), ("slow", -0.5),
    ("long", -0.3), ("bad", -0.8), ("terrible", -1.0), ("not", -0.3), ("clean", 0.3),
    ("délicieux", 1.0), ("excellent", 1.0), ("rapide", 0.5), ("aimable", 0.7), ("bon", 0.6), ("froid", -0.7),
    ("cher", -0.6), ("lent", -0.5), ("mauvais", -0.8), ("sale", -0.7),
]


def lexicon_table(spark: SparkSession, pairs=None) -> DataFrame:
    """The lexicon as a table (term, weight), one row per term (the last weight wins)."""
    rows = dict(pairs or DEFAULT_LEXICON)
    return spark.createDataFrame(sorted(rows.items()), "term string, weight double")


def sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean weight of lexicon words per review, its band and triage; 0 without matches."""
    words = reviews.select("review_id", F.explode(terms("review_text")).alias("term"))
    lex = bounded_broadcast(lexicon.select(F.lower("term").alias("term"), "weight"))
    scored = (words.join(lex, "term").groupBy("review_id")
              .agg(F.avg("weight").alias("_s")))
    # Rounded to 9 decimals so a mean that is exactly a band bound stays on it.
    score = F.coalesce(F.round("_s", 9), F.lit(0.0))
    return (reviews.select("review_id", "truck_name").join(scored, "review_id", "left")
            .select("review_id", "truck_name", score.alias("score"),
                    F.when(score < -0.3, "negative").when(score > 0.3, "positive").otherwise("neutral").alias("band"),
                    F.when(score < -0.3, "urgent").when(score < 0, "attention").otherwise("ok").alias("triage")))


def sentiment_by_truck(scored: DataFrame) -> DataFrame:
    """Mean score and band counts per truck."""
    return (scored.groupBy("truck_name")
            .agg(F.avg("score").alias("mean_score"), F.count_if(F.col("band") == "positive").alias("positive"),
                 F.count_if(F.col("band") == "neutral").alias("neutral"),
                 F.count_if(F.col("band") == "negative").alias("negative")))


# Redaction patterns, applied in this order: e-mail, card number, phone number.
EMAIL_PATTERN = r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
CARD_PATTERN = r"\d(?:[ -]?\d){12,18}"
PHONE_PATTERN = r"\+?\d(?: ?\d){8,11}"


def redact_pii(reviews: DataFrame) -> DataFrame:
    """Mask e-mails, card numbers and phone numbers; count the replacements."""
    text = F.col("review_text")
    n_email = F.regexp_count(text, F.lit(EMAIL_PATTERN))
    t1 = F.regexp_replace(text, EMAIL_PATTERN, "[EMAIL]")
    n_card = F.regexp_count(t1, F.lit(CARD_PATTERN))
    t2 = F.regexp_replace(t1, CARD_PATTERN, "[CARD]")
    n_phone = F.regexp_count(t2, F.lit(PHONE_PATTERN))
    t3 = F.regexp_replace(t2, PHONE_PATTERN, "[PHONE]")
    return reviews.select("review_id", t3.alias("redacted_text"),
                          F.coalesce(n_email + n_card + n_phone, F.lit(0)).cast("int").alias("redactions"))


def language_profiles(labelled: DataFrame, text_col: str = "review_text", lang_col: str = "language") -> DataFrame:
    """Per (language, term): log probability with add-one smoothing, plus each language's
    log probability of an unseen term and its log prior, learned from labelled rows."""
    words = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"),
                                                               F.explode(terms(text_col)).alias("term"))
    counts = words.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    vocab = counts.select("term").distinct().count()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("_total"))
    docs = (labelled.filter(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang"))
            .agg(F.count(F.lit(1)).alias("_docs")))
    all_docs = docs.agg(F.sum("_docs").alias("_all"))
    langs = (totals.join(docs, "lang").crossJoin(all_docs)
             .select("lang", F.log(F.lit(1.0) / (F.col("_total") + vocab)).alias("unseen"),
                     F.log(F.col("_docs") / F.col("_all")).alias("prior"), "_total"))
    return (counts.join(langs, "lang")
            .select("lang", "term", F.log((F.col("n") + 1.0) / (F.col("_total") + vocab)).alias("logp"),
                    "unseen", "prior"))


def detect_language(reviews: DataFrame, profiles: DataFrame, id_col: str = "review_id",
                    text_col: str = "review_text") -> DataFrame:
    """Most likely language of each text under the profiles (naive Bayes over words)."""
    langs = bounded_broadcast(profiles.select("lang", "unseen", "prior").distinct())
    words = reviews.select(id_col, F.explode(terms(text_col)).alias("term"))
    per_lang = words.crossJoin(langs).join(profiles.select("lang", "term", "logp"), ["lang", "term"], "left")
    scores = (per_lang.groupBy(id_col, "lang", "prior")
              .agg(F.sum(F.coalesce("logp", "unseen")).alias("_ll"))
              .withColumn("_score", F.col("_ll") + F.col("prior")))
    w = Window.partitionBy(id_col).orderBy(F.desc("_score"), F.asc("lang"))
    return (scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select(id_col, F.col("lang").alias("detected_language")))


def route_language(reviews: DataFrame, target: str = "es",
                   translate: Callable[[pd.Series, str], pd.Series] | None = None) -> DataFrame:
    """Detect each review's language; pass through target-language rows, translate the rest.

    ``translate(texts, target)`` is the caller's model, applied once per distinct text
    in Arrow batches. Without a model, rows to translate keep a null ``translated_text``.
    Reviews with no words are routed as already in the target language.
    """
    profiles = language_profiles(reviews)
    detected = detect_language(reviews, profiles)
    routed = (reviews.select("review_id", "review_text").join(detected, "review_id", "left")
              .withColumn("route", F.when(F.col("detected_language").isNull()
                                          | (F.col("detected_language") == target), "pass").otherwise("translate")))
    if translate is None:
        return routed.withColumn("translated_text", F.when(F.col("route") == "pass", F.col("review_text")))

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({"review_text": pdf["review_text"], "_out": translate(pdf["review_text"], target)})

    todo = routed.filter(F.col("route") == "translate").select("review_text").distinct()
    done = todo.mapInPandas(run, "review_text string, _out string")
    return (routed.join(done, "review_text", "left")
            .withColumn("translated_text", F.when(F.col("route") == "pass", F.col("review_text"))
                        .otherwise(F.col("_out"))).drop("_out"))


def summarize_groups(reviews: DataFrame, group: str = "truck_name", text_col: str = "review_text",
                     k: int = 3) -> DataFrame:
    """Extractive summary per group: its ``k`` most representative sentences (Luhn 1958).

    Term frequencies are counted over every sentence of the group. Repeated sentences
    (equal after trimming and lower-casing) count once as candidates, at their first
    occurrence. A candidate's score is the mean group frequency of its terms; the top
    ``k`` per group (ties by first occurrence) are joined in order of appearance. All
    steps are aggregations or per-group top-k, so groups of any size are summarised.
    Terms travel with a hash of their sentence, and only the scores meet the texts again.
    """
    sentences = (reviews.select(group, "review_id", F.posexplode(F.split(F.col(text_col), r"(?<=[.!?])\s+"))
                                .alias("pos", "sentence"))
                 .filter(F.length(F.trim("sentence")) > 0)
                 .withColumn("_norm", F.lower(F.trim("sentence"))))
    freq = (sentences.select(group, F.explode(terms("sentence")).alias("term"))
            .groupBy(group, "term").agg(F.count(F.lit(1)).alias("f")))
    first = (sentences.groupBy(group, "_norm")
             .agg(F.min(F.struct("review_id", "pos", "sentence")).alias("_first"))
             .select(group, "_norm", F.xxhash64("_norm").alias("_key"), "_first.review_id", "_first.pos",
                     "_first.sentence"))
    # Candidates are told apart by their sentence, as rows may share an id.
    scored = (first.select(group, "_key", F.explode(terms("sentence")).alias("term"))
              .join(freq, [group, "term"]).groupBy(group, "_key").agg(F.avg("f").alias("score")))
    w = Window.partitionBy(group).orderBy(F.desc("score"), F.asc("review_id"), F.asc("pos"), F.asc("_norm"))
    top = (first.join(scored, [group, "_key"])
           .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k))
    sizes = reviews.groupBy(group).agg(F.count(F.lit(1)).alias("reviews"))
    return (top.groupBy(group)
            .agg(F.sort_array(F.collect_list(F.struct("review_id", "pos", "sentence"))).alias("_s"))
            .select(group, F.array_join(F.transform("_s", lambda s: F.trim(s["sentence"])), " ").alias("summary"))
            .join(sizes, group))


# Default review labels: (label, description). Descriptions list the words that signal them.
DEFAULT_LABELS = [
    ("food", "comida food nourriture deliciosa delicious délicieux sabor taste porcion portion fria cold froid"),
    ("service", "servicio service atencion attention amable friendly aimable rapido fast rapide lento slow"),
    ("price", "precio price prix caro expensive cher justo fair barato cheap"),
    ("hygiene", "higiene hygiene hygiène limpio clean propre sucio dirty sale puesto stand"),
    ("waiting", "fila line queue espera wait attente larga long tarde late took"),
]


def classify(reviews: DataFrame, labels: DataFrame, multi: bool = False, threshold: float = 0.0,
             id_col: str = "review_id", text_col: str = "review_text") -> DataFrame:
    """One label (arg-max) or all labels above ``threshold`` per review, by weighted term overlap.

    A label's terms are its name and description terms; each shared distinct term adds
    1 / (number of labels using that term), so terms common to many labels count less.
    Reviews with no overlap get no label.
    """
    label_terms = (labels.select("label", F.explode(F.array_distinct(
        F.concat(terms("label"), terms(F.coalesce(F.col("description"), F.lit("")))))).alias("term")))
    weights = label_terms.groupBy("term").agg((1.0 / F.count(F.lit(1))).alias("w"))
    lt = bounded_broadcast(label_terms.join(weights, "term"))
    words = reviews.select(id_col, F.explode(F.array_distinct(terms(text_col))).alias("term"))
    scores = words.join(lt, "term").groupBy(id_col, "label").agg(F.sum("w").alias("score"))
    if multi:
        picked = scores.filter(F.col("score") > threshold)
    else:
        w = Window.partitionBy(id_col).orderBy(F.desc("score"), F.asc("label"))
        picked = scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    agg = picked.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(-F.col("score"), F.col("label"))))
                                     .alias("_l"))
    return (reviews.select(id_col).join(agg, id_col, "left")
            .select(id_col, F.coalesce(F.transform("_l", lambda s: s["label"]), F.array().cast("array<string>"))
                    .alias("labels")))


def labels_table(spark: SparkSession, pairs=None) -> DataFrame:
    return spark.createDataFrame(list(pairs or DEFAULT_LABELS), "label string, description string")


def _reviews(spark, d):
    return read_table(spark, d, "food_reviews")


def review_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts, mean rating and positive / negative counts per truck."""
    return rating_summary(_reviews(spark, tables_dir))


# Review aspects: (column, words that name the aspect in Spanish, English or French).
ASPECTS = [
    ("food_quality", "comida plato sabor food dish taste flavour nourriture plat goût"),
    ("service", "servicio atención personal service staff attention serveur accueil"),
    ("value", "precio valor caro barato price value expensive cheap prix valeur cher"),
    ("atmosphere", "ambiente lugar música atmosphere place music ambiance endroit musique"),
]

# Sentences end at runs of '.', '!' or '?'.
SENTENCE_END = "[.!?]+"


def _band(score: F.Column) -> F.Column:
    return F.when(score < -0.3, "negative").when(score > 0.3, "positive").otherwise("neutral")


def aspect_sentiment(reviews: DataFrame, lexicon: DataFrame, aspects=None) -> DataFrame:
    """Overall band and one band per named aspect for every review, aspects as columns.

    A sentence mentions an aspect when it holds one of the aspect's words. The aspect's
    score is the mean lexicon weight of the words of the sentences that mention it (0
    when none of them carries a lexicon word); an aspect no sentence mentions is null.
    """
    aspects = aspects or ASPECTS
    spark = reviews.sparkSession
    aspect_terms = (spark.createDataFrame(aspects, "aspect string, words string")
                    .select("aspect", F.explode(F.array_distinct(terms("words"))).alias("term")))
    lex = bounded_broadcast(lexicon.select(F.lower("term").alias("term"), "weight"))
    sentences = reviews.select("review_id", F.posexplode(F.split(F.coalesce("review_text", F.lit("")), SENTENCE_END))
                               .alias("s_pos", "sentence"))
    words = sentences.select("review_id", "s_pos", F.explode(terms("sentence")).alias("term"))
    mentions = words.join(bounded_broadcast(aspect_terms), "term").select("review_id", "s_pos", "aspect").distinct()
    weights = (words.join(lex, "term").groupBy("review_id", "s_pos")
               .agg(F.sum("weight").alias("_w"), F.count(F.lit(1)).alias("_n")))
    per_aspect = (mentions.join(weights, ["review_id", "s_pos"], "left").groupBy("review_id", "aspect")
                  .agg(F.coalesce(F.round(F.try_divide(F.sum("_w"), F.sum("_n")), 9), F.lit(0.0)).alias("_s"))
                  .withColumn("_band", _band(F.col("_s"))))
    names = [a for a, _ in aspects]
    wide = per_aspect.groupBy("review_id").pivot("aspect", names).agg(F.first("_band"))
    overall = sentiment(reviews, lexicon).select("review_id", "truck_name", F.col("band").alias("overall"))
    return (overall.join(wide, "review_id", "left")
            .select("review_id", "truck_name", "overall", *[F.col(n) for n in names]))


def review_aspect_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall and per-aspect sentiment bands of every review."""
    return aspect_sentiment(_reviews(spark, tables_dir), lexicon_table(spark))


# Words that signal a complaint about waiting, in Spanish, English and French.
WAITING_WORDS = "espera esperar fila lento tarde wait waited waiting queue line slow late attente attendre lent"


def semantic_filter(df: DataFrame, text_col: str, keywords: str, min_hits: int = 1,
                    model_fn: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Rows of ``df`` whose text answers yes to a question.

    The cheap test runs first and in the JVM: the text must hold at least ``min_hits``
    distinct words of ``keywords``. When ``model_fn`` is given (a function from a pandas
    Series of texts to a Series of booleans, such as a call to a language model), it
    decides among the rows that passed, in Arrow batches, so the model never sees rows
    the keywords already rule out.
    """
    wanted = F.array_distinct(terms(F.lit(keywords)))
    hits = F.size(F.array_intersect(F.array_distinct(terms(text_col)), wanted))
    passed = df.filter(hits >= min_hits)
    if model_fn is None:
        return passed

    @F.pandas_udf("boolean")
    def ask(texts: pd.Series) -> pd.Series:
        return model_fn(texts.fillna("")).astype(bool)

    return passed.filter(ask(F.col(text_col)))


def review_waiting_complaints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that mention waiting, queues or slowness."""
    return semantic_filter(_reviews(spark, tables_dir), "review_text", WAITING_WORDS).select(
        "review_id", "truck_name", "review_text")


def review_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon sentiment, band and triage of every review."""
    return sentiment(_reviews(spark, tables_dir), lexicon_table(spark))


def review_sentiment_by_truck_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment score and band counts per truck."""
    return sentiment_by_truck(review_sentiment_job(spark, tables_dir))


def review_redact_pii_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts with e-mails, card and phone numbers masked."""
    return redact_pii(_reviews(spark, tables_dir))


def review_language_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected language and route of every review for a Spanish-language target."""
    return route_language(_reviews(spark, tables_dir), "es")


def review_summarize_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A three-sentence extractive summary of each truck's reviews."""
    return summarize_groups(_reviews(spark, tables_dir))


def text_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All matching topic labels of every review."""
    return classify(_reviews(spark, tables_dir), labels_table(spark), multi=True)


REVIEW_RATING_SUMMARY_SQL = """
SELECT truck_name, count(*) AS reviews, count(rating) AS rated, avg(rating) AS mean_rating,
       count_if(rating >= 4) AS positive, count_if(rating <= 2) AS negative,
       100.0 * count_if(rating >= 4) / nullif(count(rating), 0) AS positive_pct
FROM food_reviews GROUP BY truck_name"""

REVIEW_SENTIMENT_SQL = """
WITH lex(term, weight) AS (VALUES """ + ", ".join(
    f"('{t}', {w})" for t, w in sorted(dict(DEFAULT_LEXICON).items())) + """),
w AS (SELECT review_id, unnest(list_filter(regexp_split_to_array(lower(coalesce(review_text, '')),
                                                                 '[^\\p{L}\\p{N}]+'), lambda x: x <> '')) AS term
      FROM food_reviews),
s AS (SELECT review_id, round(avg(weight), 9) AS s FROM w JOIN lex USING (term) GROUP BY review_id),
r AS (SELECT f.review_id, f.truck_name, coalesce(s.s, 0.0) AS score FROM food_reviews f LEFT JOIN s USING (review_id))
SELECT review_id, truck_name, score,
       CASE WHEN score < -0.3 THEN 'negative' WHEN score > 0.3 THEN 'positive' ELSE 'neutral' END AS band,
       CASE WHEN score < -0.3 THEN 'urgent' WHEN score < 0 THEN 'attention' ELSE 'ok' END AS triage
FROM r"""

REVIEW_REDACT_PII_SQL = f"""
WITH a AS (
  SELECT review_id, review_text AS t0, len(regexp_extract_all(review_text, '{EMAIL_PATTERN}')) AS n1,
         regexp_replace(review_text, '{EMAIL_PATTERN}', '[EMAIL]', 'g') AS t1
  FROM food_reviews),
b AS (SELECT *, len(regexp_extract_all(t1, '{CARD_PATTERN}')) AS n2,
             regexp_replace(t1, '{CARD_PATTERN}', '[CARD]', 'g') AS t2 FROM a),
c AS (SELECT *, len(regexp_extract_all(t2, '{PHONE_PATTERN}')) AS n3,
             regexp_replace(t2, '{PHONE_PATTERN}', '[PHONE]', 'g') AS t3 FROM b)
SELECT review_id, t3 AS redacted_text, CAST(coalesce(n1 + n2 + n3, 0) AS INTEGER) AS redactions FROM c"""

REVIEW_ASPECT_SENTIMENT_SQL = """
WITH lex(term, weight) AS (VALUES """ + ", ".join(
    f"('{t}', {w})" for t, w in sorted(dict(DEFAULT_LEXICON).items())) + """),
asp(aspect, words) AS (VALUES """ + ", ".join(f"('{a}', '{w}')" for a, w in ASPECTS) + """),
aterm AS (SELECT DISTINCT aspect, unnest(list_filter(regexp_split_to_array(lower(words), '[^\\p{L}\\p{N}]+'),
                                                      lambda x: x <> '')) AS term FROM asp),
s AS (SELECT review_id, generate_subscripts(parts, 1) AS s_pos, unnest(parts) AS sentence
      FROM (SELECT review_id, regexp_split_to_array(coalesce(review_text, ''), '[.!?]+') AS parts FROM food_reviews)),
w AS (SELECT review_id, s_pos, unnest(list_filter(regexp_split_to_array(lower(sentence), '[^\\p{L}\\p{N}]+'),
                                                  lambda x: x <> '')) AS term FROM s),
m AS (SELECT DISTINCT review_id, s_pos, aspect FROM w JOIN aterm USING (term)),
sw AS (SELECT review_id, s_pos, sum(weight) AS sw, count(*) AS n FROM w JOIN lex USING (term) GROUP BY 1, 2),
pa AS (SELECT review_id, aspect, coalesce(round(sum(sw) / sum(n), 9), 0.0) AS sc
       FROM m LEFT JOIN sw USING (review_id, s_pos) GROUP BY 1, 2),
pb AS (SELECT review_id, aspect,
              CASE WHEN sc < -0.3 THEN 'negative' WHEN sc > 0.3 THEN 'positive' ELSE 'neutral' END AS b FROM pa),
ow AS (SELECT review_id, unnest(list_filter(regexp_split_to_array(lower(coalesce(review_text, '')), '[^\\p{L}\\p{N}]+'),
                                            lambda x: x <> '')) AS term FROM food_reviews),
os AS (SELECT review_id, round(avg(weight), 9) AS s FROM ow JOIN lex USING (term) GROUP BY review_id),
o AS (SELECT f.review_id, f.truck_name, coalesce(os.s, 0.0) AS score FROM food_reviews f LEFT JOIN os USING (review_id))
SELECT o.review_id, o.truck_name,
       CASE WHEN score < -0.3 THEN 'negative' WHEN score > 0.3 THEN 'positive' ELSE 'neutral' END AS overall,
       """ + ",\n       ".join(f"max(CASE WHEN pb.aspect = '{a}' THEN pb.b END) AS {a}" for a, _ in ASPECTS) + """
FROM o LEFT JOIN pb USING (review_id)
GROUP BY o.review_id, o.truck_name, o.score"""

REVIEW_WAITING_COMPLAINTS_SQL = """
WITH kw AS (SELECT DISTINCT unnest(list_filter(regexp_split_to_array(lower('""" + WAITING_WORDS + """'),
                                                                    '[^\\p{L}\\p{N}]+'), lambda x: x <> '')) AS term),
w AS (SELECT DISTINCT review_id, unnest(list_filter(regexp_split_to_array(lower(coalesce(review_text, '')),
                                                                          '[^\\p{L}\\p{N}]+'), lambda x: x <> '')) AS term
      FROM food_reviews),
h AS (SELECT review_id FROM w JOIN kw USING (term) GROUP BY review_id HAVING count(*) >= 1)
SELECT review_id, truck_name, review_text FROM food_reviews WHERE review_id IN (SELECT review_id FROM h)"""
