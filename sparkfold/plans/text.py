"""Text analytics jobs over opinion posts (``posts``: post_id, source, class, text).

Three tokenizers are used, each named for its rules (see
``sparkfold.functions.text``): plain tokens for word, bigram and vocabulary
counts; content words for the case-keeping count; letter runs for relative
frequencies, contexts and concordance.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions import text as tx
from sparkfold.operators import relational as rel
from sparkfold.operators import text as ot
from sparkfold.operators.search import search, write_index
from sparkfold.session import fresh_folder
from sparkfold.tables import read_table

_STOP_SQL = "(" + ", ".join(f"'{w}'" for w in tx.STOP_WORDS) + ")"
# Plain tokens of every post in DuckDB: LF lines, single spaces, ASCII letters and digits, lower case.
_PLAIN_SQL = r"""
SELECT post_id, source, class, lower(regexp_replace(tok, '[^A-Za-z0-9]', '', 'g')) AS word
FROM (SELECT post_id, source, class,
        unnest(string_split_regex(replace(text, chr(13) || chr(10), chr(10)), '[ \n]')) AS tok FROM posts)
"""
_LETTER_SQL = r"""
SELECT post_id, source, unnest(regexp_extract_all(text, '\p{L}+')) AS tok FROM posts
"""


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def plain_word_rows(posts: DataFrame, keep: list[str] | None = None, drop_stop: bool = False) -> DataFrame:
    rows = ot.token_rows(posts, tx.plain_tokens("text"), keep=keep)
    if drop_stop:
        rows = rows.where((F.col("word") != "") & ~F.col("word").isin(*tx.STOP_WORDS))
    return rows


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-token frequencies over all posts; the counts are also saved as tab-separated lines."""
    counts = ot.word_counts(_posts(spark, folder), tx.plain_tokens("text"))
    path = fresh_folder(spark, "word-count")
    counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value")).write.mode("overwrite").text(path)
    saved = spark.read.text(path)
    parts = F.split("value", "\t", 2)
    return saved.select(parts.getItem(0).alias("word"), parts.getItem(1).cast("long").alias("n"))


WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS n FROM ({_PLAIN_SQL}) GROUP BY word"


def content_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Content-word counts: case kept; stop words, ``I`` and empty tokens dropped."""
    return ot.word_counts(_posts(spark, folder), tx.content_tokens("text"))


CONTENT_WORD_COUNT_SQL = rf"""
SELECT word, COUNT(*) AS n FROM (
  SELECT regexp_replace(tok, '[^A-Za-z0-9 ]', '', 'g') AS word
  FROM (SELECT unnest(string_split_regex(text, '[\s\x0B]+')) AS tok FROM posts))
WHERE word <> '' AND word <> 'I' AND lower(word) NOT IN {_STOP_SQL} GROUP BY word
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Top 200 non-stop words, top 10 words longer than seven characters, and the top 30 per class."""
    rows = plain_word_rows(_posts(spark, folder), keep=["class"], drop_stop=True)
    overall = rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("word").asc()]
    top200 = rel.top_k(overall, order, 200).select(F.lit("top200").alias("list"), "rank", "word", "n")
    long10 = rel.top_k(overall.where(F.length("word") > 7), order, 10).select(F.lit("long10").alias("list"), "rank", "word", "n")
    per_class = rows.where(F.col("class").isin("Pos", "Neg")).groupBy("class", "word").agg(F.count(F.lit(1)).alias("n"))
    by_class = rel.top_k_per_group(per_class, ["class"], order, 30).select(
        F.concat(F.col("class"), F.lit("30")).alias("list"), "rank", "word", "n"
    )
    return top200.unionByName(long10).unionByName(by_class)


_TOP_BASE = f"SELECT class, word FROM ({_PLAIN_SQL}) WHERE word <> '' AND word NOT IN {_STOP_SQL}"
TOP_WORDS_SQL = f"""
WITH r AS ({_TOP_BASE}), o AS (SELECT word, COUNT(*) AS n FROM r GROUP BY word),
c AS (SELECT class, word, COUNT(*) AS n FROM r WHERE class IN ('Pos', 'Neg') GROUP BY class, word)
SELECT 'top200' AS list, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM o
QUALIFY rank <= 200
UNION ALL
SELECT 'long10', CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM o WHERE length(word) > 7
QUALIFY rank <= 10
UNION ALL
SELECT class || '30', CAST(row_number() OVER (PARTITION BY class ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c
QUALIFY rank <= 30
"""


def count_of_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct plain words occur exactly n times (the empty word included)."""
    return ot.count_of_counts(ot.word_counts(_posts(spark, folder), tx.plain_tokens("text")))


COUNT_OF_COUNTS_SQL = f"SELECT n, COUNT(*) AS n_words FROM ({WORD_COUNT_SQL}) GROUP BY n"


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of adjacent word pairs within a sentence of a line."""
    return ot.bigram_counts(_posts(spark, folder))


BIGRAM_COUNT_SQL = r"""
WITH l AS (SELECT unnest(string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10))) AS line FROM posts),
s AS (SELECT unnest(string_split(regexp_replace(line, '([.!?]) ', '\1' || chr(1), 'g'), chr(1))) AS sentence FROM l),
p AS (SELECT list_transform(string_split(sentence, ' '), lambda x: lower(regexp_replace(x, '[^A-Za-z0-9]', '', 'g'))) AS w FROM s),
i AS (SELECT w, unnest(range(1, len(w))) AS k FROM p WHERE len(w) >= 2)
SELECT w[k] AS first, w[k + 1] AS second, COUNT(*) AS n FROM i GROUP BY 1, 2
"""

BIGRAM_WORD = "film"


def bigrams_with_word(spark: SparkSession, folder: str) -> DataFrame:
    """Bigram counts with the word ``film`` on either side."""
    return bigram_count(spark, folder).where((F.col("first") == BIGRAM_WORD) | (F.col("second") == BIGRAM_WORD))


BIGRAMS_WITH_WORD_SQL = f"SELECT * FROM ({BIGRAM_COUNT_SQL}) WHERE first = '{BIGRAM_WORD}' OR second = '{BIGRAM_WORD}'"


def length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per post: words, sentences, characters and mean word length."""
    return ot.length_stats(_posts(spark, folder), keep=["post_id", "source", "class"])


# Words chosen for relative frequencies (case-sensitive).
CHOSEN_WORDS = ["the", "and", "film", "wonderful", "dull", "Mr"]


def relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive share of each chosen word among each source's letter tokens, zero-filled."""
    return ot.word_shares(_posts(spark, folder), "source", tx.letter_tokens("text"), CHOSEN_WORDS)


_WORDS_VALUES = ", ".join(f"('{w}')" for w in CHOSEN_WORDS)
RELATIVE_FREQUENCY_SQL = rf"""
WITH t AS ({_LETTER_SQL}),
tot AS (SELECT source, COUNT(tok) AS total FROM (SELECT p.source, t.tok FROM (SELECT DISTINCT source FROM posts) p
        LEFT JOIN t USING (source)) GROUP BY source),
w(word) AS (VALUES {_WORDS_VALUES})
SELECT tot.source, w.word, COUNT(t.tok) AS n, tot.total,
  CASE WHEN tot.total > 0 THEN CAST(COUNT(t.tok) AS DOUBLE) / tot.total ELSE 0.0 END AS share
FROM tot CROSS JOIN w LEFT JOIN t ON t.source = tot.source AND t.tok = w.word
GROUP BY tot.source, w.word, tot.total
"""


def frequency_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per chosen word: the sources of highest and lowest share and the gap; the two widest gaps."""
    shares = relative_frequency(spark, folder)
    hi = Window.partitionBy("word").orderBy(F.col("share").desc(), F.col("source").asc())
    lo = Window.partitionBy("word").orderBy(F.col("share").asc(), F.col("source").asc())
    top = shares.withColumn("_r", F.row_number().over(hi)).where("_r = 1").select(
        "word", F.col("source").alias("max_source"), F.col("share").alias("max_share")
    )
    bottom = shares.withColumn("_r", F.row_number().over(lo)).where("_r = 1").select(
        "word", F.col("source").alias("min_source"), F.col("share").alias("min_share")
    )
    spread = top.join(bottom, "word").withColumn("gap", F.col("max_share") - F.col("min_share"))
    return rel.top_k(spread, [F.col("gap").desc(), F.col("word").asc()], 2).select(
        "rank", "word", "max_source", "max_share", "min_source", "min_share", "gap"
    )


FREQUENCY_SPREAD_SQL = f"""
WITH s AS ({RELATIVE_FREQUENCY_SQL}),
hi AS (SELECT word, source AS max_source, share AS max_share FROM s
       QUALIFY row_number() OVER (PARTITION BY word ORDER BY share DESC, source) = 1),
lo AS (SELECT word, source AS min_source, share AS min_share FROM s
       QUALIFY row_number() OVER (PARTITION BY word ORDER BY share, source) = 1),
g AS (SELECT hi.word, max_source, max_share, min_source, min_share, max_share - min_share AS gap FROM hi JOIN lo USING (word))
SELECT CAST(row_number() OVER (ORDER BY gap DESC, word) AS INTEGER) AS rank, * FROM g ORDER BY gap DESC, word LIMIT 2
"""

CONCORDANCE_WORD = "dull"
CONCORDANCE_WIDTH = 5
CONCORDANCE_LIMIT = 10


def concordance(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten occurrences of ``dull`` (any case) with five letter tokens either side."""
    posts = _posts(spark, folder)
    toks = ot.positioned_tokens(posts, tx.letter_tokens("text"), ["post_id"])
    first = (
        toks.where(F.lower("token") == CONCORDANCE_WORD)
        .orderBy("post_id", "position")
        .limit(CONCORDANCE_LIMIT)
        .withColumn("seq", F.row_number().over(Window.orderBy("post_id", "position")).cast("int"))
    )
    # Context is cut from the few posts that hold a kept match, not carried through the search.
    ctx = posts.join(first.select("post_id").distinct(), "post_id", "left_semi").select(
        "post_id", tx.letter_tokens("text").alias("_t")
    )
    w = CONCORDANCE_WIDTH
    p = F.col("position")
    start = F.greatest(p - w, F.lit(1))
    return first.join(ctx, "post_id").select(
        "seq",
        "post_id",
        "position",
        F.array_join(F.slice("_t", start, p - start), " ").alias("left"),
        F.col("token").alias("word"),
        F.array_join(F.slice("_t", p + 1, F.lit(w)), " ").alias("right"),
    )


CONCORDANCE_SQL = rf"""
WITH t AS (SELECT post_id, regexp_extract_all(text, '\p{{L}}+') AS toks FROM posts),
m AS (SELECT post_id, toks, unnest(range(1, len(toks) + 1)) AS position FROM t),
f AS (SELECT * FROM m WHERE lower(toks[position]) = '{CONCORDANCE_WORD}' ORDER BY post_id, position LIMIT {CONCORDANCE_LIMIT})
SELECT CAST(row_number() OVER (ORDER BY post_id, position) AS INTEGER) AS seq, post_id, CAST(position AS INTEGER) AS position,
  array_to_string(toks[greatest(position - {CONCORDANCE_WIDTH}, 1):position - 1], ' ') AS "left",
  toks[position] AS word, array_to_string(toks[position + 1:position + {CONCORDANCE_WIDTH}], ' ') AS "right"
FROM f
"""


def _contexts(spark: SparkSession, folder: str) -> DataFrame:
    return ot.contexts(_posts(spark, folder), F.transform(tx.letter_tokens("text"), lambda x: F.lower(x)))


SIMILAR_TO = "film"


def similar_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words sharing the most distinct (previous, next) contexts with ``film``."""
    return ot.similar_words(_contexts(spark, folder), SIMILAR_TO, 20).select("rank", "word", "shared")


_CONTEXT_SQL = r"""
WITH t AS (SELECT list_transform(regexp_extract_all(text, '\p{L}+'), lambda x: lower(x)) AS toks FROM posts),
c AS (SELECT toks[k - 1] AS prev, toks[k] AS word, toks[k + 1] AS next
      FROM (SELECT toks, unnest(range(2, len(toks))) AS k FROM t WHERE len(toks) >= 3))
"""
SIMILAR_WORDS_SQL = f"""
{_CONTEXT_SQL},
d AS (SELECT DISTINCT prev, word, next FROM c),
f AS (SELECT prev, next FROM d WHERE word = '{SIMILAR_TO}'),
s AS (SELECT d.word, COUNT(*) AS shared FROM d JOIN f USING (prev, next) WHERE d.word <> '{SIMILAR_TO}' GROUP BY d.word)
SELECT CAST(row_number() OVER (ORDER BY shared DESC, word) AS INTEGER) AS rank, word, shared FROM s
ORDER BY shared DESC, word LIMIT 20
"""

CONTEXT_WORDS = ["wonderful", "dull"]


def common_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Contexts in which both ``wonderful`` and ``dull`` occur."""
    return ot.common_contexts(_contexts(spark, folder), CONTEXT_WORDS)


COMMON_CONTEXTS_SQL = f"""
{_CONTEXT_SQL}
SELECT prev, next, COUNT(*) AS n FROM c WHERE word IN ('wonderful', 'dull') GROUP BY prev, next
HAVING COUNT(DISTINCT word) = 2
"""

SYNSET_PREFIX = 3
LEXICON_MIN_LETTERS = 4


def lexicon_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the long frequent words into synonym sets from a lexicon built from the posts."""
    posts = _posts(spark, folder)
    lexicon = (
        ot.token_rows(posts, F.transform(tx.letter_tokens("text"), lambda x: F.lower(x)))
        .where(F.length("word") >= LEXICON_MIN_LETTERS)
        .select("word")
        .distinct()
        .withColumn("synset", F.substring("word", 1, SYNSET_PREFIX))
    )
    queries = top_words(spark, folder).where(F.col("list") == "long10").select("word")
    known = queries.join(lexicon, "word", "left")
    # Only the synsets of the query words are gathered.
    members = lexicon.join(known.where(F.col("synset").isNotNull()).select("synset").distinct(), "synset", "left_semi")
    sets = members.groupBy("synset").agg(F.array_sort(F.collect_list("word")).alias("_all"))
    out = known.join(sets, "synset", "left").select(
        "word",
        F.coalesce(F.filter("_all", lambda x: x != F.col("word")), F.array().cast("array<string>")).alias("synonyms"),
    )
    out = out.withColumn("n_synonyms", F.size("synonyms").cast("int"))
    return out.withColumn("largest", F.col("n_synonyms") == F.max("n_synonyms").over(Window.partitionBy()))


def word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity of plain words used in both classes, with frequent neutral words marked as stop words."""
    rows = plain_word_rows(_posts(spark, folder).where(F.col("class").isin("Pos", "Neg")), keep=["class"]).where(
        F.col("word") != ""
    )
    return ot.class_polarity(rows, "class", "Pos", "Neg")


WORD_POLARITY_SQL = f"""
WITH c AS (SELECT word, COUNT(*) FILTER (WHERE class = 'Pos') AS pos, COUNT(*) FILTER (WHERE class = 'Neg') AS neg
           FROM ({_PLAIN_SQL}) WHERE class IN ('Pos', 'Neg') AND word <> '' GROUP BY word)
SELECT word, pos, neg, abs(pos - neg) / CAST(pos + neg AS DOUBLE) AS polarity,
  (pos + neg >= 50 AND abs(pos - neg) / CAST(pos + neg AS DOUBLE) < 0.1) AS is_stop
FROM c WHERE pos > 0 AND neg > 0
"""

MIN_DOCUMENT_FREQUENCY = 4


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per post for non-stop plain words found in at least four posts."""
    rows = plain_word_rows(_posts(spark, folder), keep=["post_id"], drop_stop=True)
    return ot.document_terms(rows, "post_id", MIN_DOCUMENT_FREQUENCY)


DOCUMENT_TERMS_SQL = f"""
WITH r AS (SELECT post_id, word AS term, COUNT(*) AS n FROM ({_PLAIN_SQL}) WHERE word <> '' AND word NOT IN {_STOP_SQL}
           GROUP BY 1, 2)
SELECT post_id, term, n FROM r WHERE term IN (SELECT term FROM r GROUP BY term HAVING COUNT(*) >= {MIN_DOCUMENT_FREQUENCY})
"""


def _class_vocab(spark: SparkSession, folder: str, label: str) -> DataFrame:
    posts = _posts(spark, folder).where(F.col("class") == label)
    return plain_word_rows(posts).where(F.col("word") != "").select("word").distinct()


def vocabulary_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plain words of positive posts never used in negative ones."""
    return _class_vocab(spark, folder, "Pos").join(_class_vocab(spark, folder, "Neg"), "word", "left_anti")


VOCABULARY_DIFFERENCE_SQL = f"""
SELECT word FROM ({_PLAIN_SQL}) WHERE class = 'Pos' AND word <> ''
EXCEPT SELECT word FROM ({_PLAIN_SQL}) WHERE class = 'Neg'
"""


def vocabulary_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plain words used in both positive and negative posts."""
    return _class_vocab(spark, folder, "Pos").join(_class_vocab(spark, folder, "Neg"), "word", "left_semi")


VOCABULARY_INTERSECTION_SQL = f"""
SELECT word FROM ({_PLAIN_SQL}) WHERE class = 'Pos' AND word <> ''
INTERSECT SELECT word FROM ({_PLAIN_SQL}) WHERE class = 'Neg'
"""


#: Slots that words are hashed to: the same for any number of distinct words, none of which is dropped.
SENTIMENT_FEATURES = 1 << 20


def sentiment_pipeline() -> Pipeline:
    """Word counts of plain tokens into an L2-penalised logistic regression."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=SENTIMENT_FEATURES),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=100),
        ]
    )


def sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic sentiment classifier on word counts; fitted on training posts, saved, reloaded, scored on test posts."""
    labelled = _posts(spark, folder).where(F.col("class").isin("Pos", "Neg")).select(
        "post_id",
        F.when(F.col("class") == "Pos", 1.0).otherwise(0.0).alias("label"),
        F.filter(tx.plain_tokens("text"), lambda w: w != "").alias("tokens"),
    )
    is_test = F.col("post_id") % 4 == 0
    model = sentiment_pipeline().fit(labelled.where(~is_test))
    path = fresh_folder(spark, "sentiment-model")
    model.write().save(path)
    scored = PipelineModel.load(path).transform(labelled.where(is_test))
    prob = vector_to_array("probability").getItem(1)
    return scored.select(
        "post_id",
        F.col("label").cast("int").alias("actual"),
        prob.alias("prob_pos"),
        (prob >= 0.5).cast("int").alias("predicted"),
    )


SEARCHES = ["wonderful cast", "dull plot", "great picture", "the house"]


def post_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best posts for each of ``SEARCHES``, answered from a stored index of the words of all posts."""
    path = fresh_folder(spark, "post-index")
    words = F.filter(tx.plain_tokens("text"), lambda w: w != "")
    write_index(_posts(spark, folder).select("post_id", words.alias("words")), path, "post_id", "words")
    return search(spark, path, SEARCHES).withColumnRenamed("id", "post_id")


POST_SEARCH_SQL = f"""
WITH w AS (SELECT post_id, word, COUNT(*) AS tf FROM ({_PLAIN_SQL}) WHERE word <> '' GROUP BY 1, 2),
size AS (SELECT posts.post_id, COALESCE(SUM(tf), 0) AS len FROM posts LEFT JOIN w USING (post_id) GROUP BY 1),
total AS (SELECT COUNT(*) AS n, AVG(len) AS mean FROM size),
df AS (SELECT word, COUNT(*) AS df FROM w GROUP BY 1),
q AS (SELECT query, unnest(string_split(query, ' ')) AS word FROM (SELECT unnest({SEARCHES}) AS query)),
s AS (
  SELECT query, post_id, ROUND(SUM(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
  FROM q JOIN w USING (word) JOIN df USING (word) JOIN size USING (post_id), total GROUP BY 1, 2)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, post_id) AS INTEGER) AS rank, post_id, score
FROM s QUALIFY rank <= 10
"""
