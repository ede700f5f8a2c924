"""Named answers from reviews, and the reviews most similar to given texts.

The caller's fields and texts are short lists next to the reviews. They travel inside the plan as
one value, so that every review is read once and nothing but the results is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.operators.keys import top_k_per_group
from tessera.sources.tables import read_table

# What a review is asked for, with the terms that give it away.
FIELDS = {
    "dish": ["arepa", "ceviche", "comida", "food", "porcion", "portion"],
    "liked": ["amable", "deliciosa", "delicious", "friendly", "great attention", "muy buena", "rapide"],
    "complaint": ["fila", "fria", "higiene", "incompleto", "line was long", "no lo recomiendo", "tardaron"],
    "price": ["price", "precio", "prix"],
}
# Texts to look for among the reviews, by id.
TEXTS = {
    1: "The food was cold and the line was long.",
    2: "La comida llego fria y tardaron demasiado.",
    3: "Great attention and a fair price.",
    4: "El pedido vino incompleto.",
}


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")


def padded(text: Column) -> Column:
    """The words of a text with a space around each, so that whole words can be found by ``contains``."""
    return F.concat(F.lit(" "), F.array_join(words(text), " "), F.lit(" "))


def extract_fields(reviews: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per review and field: the first sentence with one of its terms, and all terms found.

    ``fields`` has (field, term). Without a match the answer is null and the terms are empty.
    """
    terms = fields.select("field", F.lower("term").alias("term"), padded(F.col("term")).alias("words"))
    usable = F.when(F.trim("words") != "", F.struct("term", "words"))
    asked = (terms.groupBy("field").agg(F.collect_set(usable).alias("asked"))
             .agg(F.collect_list(F.struct("field", "asked"))).scalar())
    sentences = F.transform(F.split(F.coalesce("review_text", F.lit("")), r"[.!?\r\n]"), lambda text: F.struct(
        F.regexp_replace(text, r"(?U)^\s+|\s+$", "").alias("text"), padded(text).alias("words")))
    has = lambda sentence, term: F.contains(sentence["words"], term["words"])
    answers = F.filter("sentences", lambda s: F.exists("asked", lambda t: has(s, t)))
    found = F.filter("asked", lambda t: F.exists("sentences", lambda s: has(s, t)))
    return (reviews.select("review_id", sentences.alias("sentences")).select("*", F.inline(asked))
            .select("review_id", "field", F.get(answers, F.lit(0))["text"].alias("answer"),
                    F.array_sort(F.array_distinct(F.transform(found, lambda t: t["term"]))).alias("terms")))


def squared_length(found: Column) -> Column:
    """The sum of squared word counts. In sorted order, the n-th copy of a word adds 2n - 1."""
    def add(state: Column, word: Column) -> Column:
        count = F.when(word == state["word"], state["count"] + 1).otherwise(F.lit(1).cast("long"))
        return F.struct(word.alias("word"), count.alias("count"), (state["total"] + 2 * count - 1).alias("total"))

    start = F.struct(F.lit("").alias("word"), F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(found), start, add, lambda state: state["total"])


def similar_reviews(reviews: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reviews most similar to each text, by the cosine of word counts, with a band of closeness.

    ``texts`` has (query_id, text). Reviews equal to the text, and texts and reviews without words, are left out.
    """
    counted = (texts.select("query_id", "text", squared_length(words(F.col("text"))).alias("squares"),
                            F.explode(words(F.col("text"))).alias("word"))
               .groupBy("query_id", "text", "squares", "word").agg(F.count("*").alias("count"))
               .groupBy("query_id", "text", "squares")
               .agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("counts")))
    queries = counted.agg(F.collect_list(F.struct("query_id", "text", "squares", "counts"))).scalar()
    # The words of a review, copies included, each add the word's count in the text.
    product = F.aggregate("words", F.lit(0).cast("long"), lambda total, word:
                          total + F.coalesce(F.try_element_at("counts", word), F.lit(0)))
    pairs = (reviews.select("review_id", "review_text", words(F.col("review_text")).alias("words"))
             .filter(F.size("words") > 0)
             .select("review_id", "review_text", "words", squared_length(F.col("words")).alias("own_squares"), F.inline(queries))
             .filter("review_text != text")
             .select("query_id", "review_id",
                     F.round(product / F.sqrt(F.col("squares").cast("double") * F.col("own_squares")), 6).alias("similarity")))
    close = F.col("similarity")
    band = (F.when(close > 0.8, "very similar").when(close > 0.6, "moderately similar")
            .when(close > 0.4, "somewhat similar").otherwise("different"))
    return top_k_per_group(pairs, ["query_id"], [close.desc(), F.col("review_id")], k).select(
        "query_id", "rank", "review_id", "similarity", band.alias("band"))


def extract_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dish, praise, complaint and price sentences of every review."""
    fields = spark.createDataFrame([(f, t) for f, terms in FIELDS.items() for t in terms], "field string, term string")
    return extract_fields(read_table(spark, tables_dir, "food_reviews"), fields)


def similar_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten reviews most similar to each of some typical remarks."""
    texts = spark.createDataFrame(list(TEXTS.items()), "query_id bigint, text string")
    return similar_reviews(read_table(spark, tables_dir, "food_reviews"), texts)
