"""Corpus statistics as DataFrame operators over (doc id, text) frames.

Tokens are produced by the array expressions of ``sparkfold.functions.text``
and exploded into long (doc, token) tables; counting is a grouped aggregate with
map-side combine, so a word as common as "the" never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.functions import text as tx


def token_rows(docs: DataFrame, tokens: Column, keep: list[str] | None = None, name: str = "word") -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns carried."""
    return docs.select(*(keep or []), F.explode(tokens).alias(name))


def positioned_tokens(docs: DataFrame, tokens: Column, keep: list[str]) -> DataFrame:
    """One row per token with its 1-based position in the document."""
    return docs.select(*keep, F.posexplode(tokens).alias("_p", "token")).withColumn("position", (F.col("_p") + 1).cast("int")).drop("_p")


def word_counts(docs: DataFrame, tokens: Column) -> DataFrame:
    return token_rows(docs, tokens).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_of_counts(counts: DataFrame) -> DataFrame:
    """How many distinct words occur exactly n times."""
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_words"))


def bigram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adjacent pairs within one sentence of one line, counted."""
    sentences = docs.select(F.explode(tx.sentence_pieces(F.col(text_col))).alias("s"))
    pairs = sentences.select(F.explode(tx.adjacent_pairs(F.col("s"))).alias("p"))
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def length_stats(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Words, sentences, characters and mean word length per document.

    Words are whitespace-separated pieces; a sentence ends at a word ending in
    ``.``, ``!`` or ``?`` other than the abbreviations ``Mr.`` and ``Mrs.``.
    """
    words = F.filter(F.split(F.col(text_col), r"\s+", -1), lambda w: w != "")
    ends = F.filter(words, lambda w: w.rlike(r"[.!?]$") & ~w.isin("Mr.", "Mrs."))
    lengths = F.transform(words, lambda w: F.length(w))
    n_words = F.size(words)
    return docs.select(
        *(keep or []),
        n_words.cast("int").alias("words"),
        F.size(ends).cast("int").alias("sentences"),
        F.length(F.regexp_replace(F.col(text_col), r"^\s+|\s+$", "")).cast("int").alias("n_chars"),
        F.when(n_words > 0, F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b) / n_words).alias("mean_word_len"),
    )


def _equals(word: str):
    return lambda x: x == word


def word_shares(docs: DataFrame, group: str, tokens: Column, words: list[str]) -> DataFrame:
    """Share of each listed word among a group's tokens, every (group, word) present.

    Counting is a conditional sum per group, so zero rows need no cross join.
    """
    t = F.col("_t")
    per_group = docs.select(group, tokens.alias("_t")).groupBy(group).agg(
        F.sum(F.size(t)).alias("total"),
        *[F.sum(F.size(F.filter(t, _equals(w)))).alias(f"_w{i}") for i, w in enumerate(words)],
    )
    entries = F.array(*[F.struct(F.lit(w).alias("word"), F.col(f"_w{i}").alias("n")) for i, w in enumerate(words)])
    long = per_group.select(group, "total", F.explode(entries).alias("e"))
    return long.select(
        group,
        F.col("e.word").alias("word"),
        F.col("e.n").cast("long").alias("n"),
        F.col("total").cast("long").alias("total"),
        F.when(F.col("total") > 0, F.col("e.n") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
    )


def contexts(docs: DataFrame, tokens: Column, keep: list[str] | None = None) -> DataFrame:
    """(prev, word, next) for every token that has a neighbour on both sides."""
    t = F.col("_t")
    n = F.size(t)
    tri = F.transform(
        F.sequence(F.lit(2), F.greatest(n - 1, F.lit(2))),
        lambda i: F.struct(F.element_at(t, i - 1).alias("prev"), F.element_at(t, i).alias("word"), F.element_at(t, i + 1).alias("next")),
    )
    return docs.select(*(keep or []), tokens.alias("_t")).where(F.size("_t") >= 3).select(
        *(keep or []), F.explode(tri).alias("c")
    ).select(*(keep or []), "c.prev", "c.word", "c.next")


def similar_words(ctx: DataFrame, word: str, k: int = 20) -> DataFrame:
    """Words sharing the most distinct (prev, next) contexts with ``word``."""
    distinct = ctx.select("prev", "word", "next").distinct()
    target = distinct.where(F.col("word") == word).select("prev", "next")
    shared = distinct.where(F.col("word") != word).join(target, ["prev", "next"], "left_semi")
    counts = shared.groupBy("word").agg(F.count(F.lit(1)).alias("shared"))
    top = counts.orderBy(F.col("shared").desc(), F.col("word").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("shared").desc(), F.col("word").asc())).cast("int"))


def common_contexts(ctx: DataFrame, words: list[str]) -> DataFrame:
    """Contexts in which every listed word occurs, with the total occurrences of those words there."""
    hits = ctx.where(F.col("word").isin(*words))
    agg = hits.groupBy("prev", "next").agg(F.count_distinct("word").alias("_k"), F.count(F.lit(1)).alias("n"))
    return agg.where(F.col("_k") == len(words)).select("prev", "next", "n")


def class_polarity(tokens: DataFrame, label: str, pos: str, neg: str, min_total: int = 50, max_polarity: float = 0.1) -> DataFrame:
    """Per word used in both classes: counts, |pos - neg| / (pos + neg), and a neutral-stop-word flag."""
    agg = tokens.groupBy("word").agg(
        F.count_if(F.col(label) == pos).alias("pos"), F.count_if(F.col(label) == neg).alias("neg")
    )
    both = agg.where((F.col("pos") > 0) & (F.col("neg") > 0))
    pol = F.abs(F.col("pos") - F.col("neg")) / (F.col("pos") + F.col("neg"))
    return both.select(
        "word",
        "pos",
        "neg",
        pol.alias("polarity"),
        (((F.col("pos") + F.col("neg")) >= min_total) & (pol < max_polarity)).alias("is_stop"),
    )


def document_terms(tokens: DataFrame, doc: str, min_df: int) -> DataFrame:
    """Long bag of words: (doc, term, n) for terms found in at least ``min_df`` documents."""
    per_doc = tokens.groupBy(doc, F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    df_counts = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") >= min_df)
    return per_doc.join(df_counts.select("term"), "term", "left_semi").select(doc, "term", "n")
