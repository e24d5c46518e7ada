"""Jobs built on mentions and lexicon scores: extraction tables, rankings and leaderboards.

Per-review attributes (rating, title, director, film, posting time) travel with each review
through the scoring pass (:func:`reelsift.plans.inputs.scored`), so results that combine
scores with mentions come from one pass over the latest reviews and need no join between
them. ``*_SQL`` constants state each result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.functions.dates import utc_date, utc_month
from reelsift.operators import mentions, words
from reelsift.operators.cleaning import with_clean_text
from reelsift.plans import inputs
from reelsift.plans.sql_parts import MENTIONS_CTE, SCORED_MENTIONS_CTE, SCORES_CTE, with_ctes
from reelsift.plans.text_jobs import store

TOP_REVIEWS_K = 20
TOP_FILMS_K = 10
TOP_DIRECTORS_K = 10
DIRECTOR_TERMS_K = 100
TOP_MENTIONED_FILMS_K = 10
TOP_WORDS_PER_FILM_K = 10

def round_half_up(c, digits: int):
    """Round half up to ``digits`` decimals (2.675 gives 2.68)."""
    return F.round(c, digits)


def top_rows(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank``; a per-task top-k, then a merge."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


# ---------------------------------------------------------------- mention tables

def rating_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with a valid 'N/10' rating in their text, stored as a table."""
    found = mentions.mentions(inputs.latest(spark, base_dir, ["review"]), "rating")
    return store(spark, base_dir, "rating_mentions", found)


def film_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews naming a quoted film title after a cue word, stored as a table."""
    found = mentions.mentions(inputs.latest(spark, base_dir, ["review"]), "title")
    return store(spark, base_dir, "film_mentions", found)


def director_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews naming a director after 'directed by', stored as a table."""
    found = mentions.mentions(inputs.latest(spark, base_dir, ["review"]), "director")
    return store(spark, base_dir, "director_mentions", found)


RATING_MENTIONS_SQL = with_ctes(MENTIONS_CTE, "SELECT * FROM ratings")
FILM_MENTIONS_SQL = with_ctes(MENTIONS_CTE, "SELECT * FROM titles")
DIRECTOR_MENTIONS_SQL = with_ctes(MENTIONS_CTE, "SELECT * FROM directors")


def director_mention_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of reviews whose text names a director."""
    found = mentions.mentions(inputs.latest(spark, base_dir, ["review"]), "director")
    return found.agg(F.count(F.lit(1)).alias("reviews"))


DIRECTOR_MENTION_COUNT_SQL = with_ctes(MENTIONS_CTE, "SELECT count(*) AS reviews FROM directors")


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per extracted rating, least common first (ten rows at most)."""
    found = mentions.mentions(inputs.latest(spark, base_dir, ["review"]), "rating")
    return (found.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("count", "rating"))


RATING_DISTRIBUTION_SQL = with_ctes(
    MENTIONS_CTE, "SELECT rating, count(*) AS count FROM ratings GROUP BY rating ORDER BY 2, 1")


def average_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean extracted reviewer rating, rounded half up to 2 decimals."""
    found = mentions.mentions(inputs.latest(spark, base_dir, ["review"]), "rating")
    return found.agg(round_half_up(F.avg("rating"), 2).alias("avg_rating"))


AVERAGE_RATING_SQL = with_ctes(MENTIONS_CTE, "SELECT round(avg(rating), 2) AS avg_rating FROM ratings")


def term_weights_director(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent words of director names, weighted."""
    found = mentions.mentions(inputs.latest(spark, base_dir, ["review"]), "director")
    freq = words.frequencies(mentions.name_words(found))
    return words.term_weights(freq, DIRECTOR_TERMS_K)


TERM_WEIGHTS_DIRECTOR_SQL = with_ctes(MENTIONS_CTE, f"""
, terms AS (SELECT unnest(string_split(director, ' ')) AS term FROM directors),
freq AS (SELECT term, count(*) AS count FROM terms GROUP BY term
         ORDER BY count DESC, term LIMIT {DIRECTOR_TERMS_K})
SELECT term, count, count / max(count) OVER () AS weight FROM freq""")


# ---------------------------------------------------------------- scores and rankings

def sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon neg, neu, pos and compound scores of every review, stored."""
    return store(spark, base_dir, "sentiment_scores", inputs.scores(spark, base_dir))


SENTIMENT_SCORES_SQL = with_ctes(SCORES_CTE, "SELECT * FROM scores")


def _top_reviews(spark: SparkSession, base_dir: str, by: str, name: str) -> DataFrame:
    s = inputs.scores(spark, base_dir).filter(F.col(by).isNotNull())
    top = top_rows(s, [F.desc(by), F.asc("review_id")], TOP_REVIEWS_K)
    return store(spark, base_dir, name, top)


def top_reviews_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 reviews with the highest pos score, stored."""
    return _top_reviews(spark, base_dir, "pos", "top_reviews_positive")


def top_reviews_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 reviews with the highest neg score, stored."""
    return _top_reviews(spark, base_dir, "neg", "top_reviews_negative")


def _top_reviews_sql(by: str) -> str:
    return with_ctes(SCORES_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY {by} DESC, review_id) AS INTEGER) AS rank, *
FROM scores WHERE {by} IS NOT NULL ORDER BY {by} DESC, review_id LIMIT {TOP_REVIEWS_K}""")


TOP_REVIEWS_POSITIVE_SQL = _top_reviews_sql("pos")
TOP_REVIEWS_NEGATIVE_SQL = _top_reviews_sql("neg")


def best_and_worst_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single most positive and most negative review (rank 1 of each list)."""
    def first(by: str):
        rank = F.struct((-F.col(by)).alias("score"), "review_id", "review_clean")
        return F.min(F.when(F.col(by).isNotNull(), rank))

    found = inputs.scores(spark, base_dir).agg(first("pos").alias("best"), first("neg").alias("worst"))
    rows = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}.review_id").alias("review_id"),
                              F.col(f"{kind}.review_clean").alias("review_clean"))
                     for kind in ("best", "worst")))
    return found.select(F.inline(rows)).filter(F.col("review_id").isNotNull())


BEST_AND_WORST_REVIEW_SQL = with_ctes(SCORES_CTE, """
SELECT * FROM (SELECT 'best' AS kind, review_id, review_clean FROM scores WHERE pos IS NOT NULL
               ORDER BY pos DESC, review_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst' AS kind, review_id, review_clean FROM scores WHERE neg IS NOT NULL
               ORDER BY neg DESC, review_id LIMIT 1)""")


def _film_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    s = inputs.scored(spark, base_dir, carry=("title",))
    return s.filter(F.col("title").isNotNull()).select("review_id", "title", "pos", "neg",
                                                       "compound")


def _director_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    s = inputs.scored(spark, base_dir, carry=("director",))
    return s.filter(F.col("director").isNotNull()).select("review_id", "director", "pos", "neg")


def film_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each title-naming review with its pos, neg and compound scores."""
    return _film_sentiment(spark, base_dir)


def director_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each director-naming review with its pos and neg scores."""
    return _director_sentiment(spark, base_dir)


FILM_SENTIMENT_CTE = SCORED_MENTIONS_CTE + """,
film_sentiment AS (
  SELECT t.review_id, t.title, s.pos, s.neg, s.compound
  FROM titles t JOIN scores s USING (review_id)),
director_sentiment AS (
  SELECT d.review_id, d.director, s.pos, s.neg
  FROM directors d JOIN scores s USING (review_id))"""

FILM_SENTIMENT_SQL = with_ctes(FILM_SENTIMENT_CTE, "SELECT * FROM film_sentiment")
DIRECTOR_SENTIMENT_SQL = with_ctes(FILM_SENTIMENT_CTE, "SELECT * FROM director_sentiment")


def _top_films(spark: SparkSession, base_dir: str, ascending: bool, name: str) -> DataFrame:
    fs = _film_sentiment(spark, base_dir).filter(F.col("compound").isNotNull())
    order = [F.asc("compound") if ascending else F.desc("compound"), F.asc("review_id")]
    top = top_rows(fs, order, TOP_FILMS_K)
    return store(spark, base_dir, name, top.select("rank", "title", "compound", "review_id"))


def top_films_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 title-naming reviews with the highest compound score, stored."""
    return _top_films(spark, base_dir, False, "top_films_positive")


def top_films_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 title-naming reviews with the lowest compound score, stored."""
    return _top_films(spark, base_dir, True, "top_films_negative")


def _top_films_sql(direction: str) -> str:
    return with_ctes(FILM_SENTIMENT_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY compound {direction}, review_id) AS INTEGER) AS rank,
  title, compound, review_id
FROM film_sentiment WHERE compound IS NOT NULL
ORDER BY compound {direction}, review_id LIMIT {TOP_FILMS_K}""")


TOP_FILMS_POSITIVE_SQL = _top_films_sql("DESC")
TOP_FILMS_NEGATIVE_SQL = _top_films_sql("ASC")


def _top_directors(spark: SparkSession, base_dir: str, by: str, name: str) -> DataFrame:
    ds = _director_sentiment(spark, base_dir).filter(F.col(by).isNotNull())
    top = top_rows(ds, [F.desc(by), F.asc("review_id")], TOP_DIRECTORS_K)
    return store(spark, base_dir, name, top.select("rank", "director", by, "review_id"))


def top_directors_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 director-naming reviews with the highest pos score, stored."""
    return _top_directors(spark, base_dir, "pos", "top_directors_positive")


def top_directors_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 director-naming reviews with the highest neg score, stored."""
    return _top_directors(spark, base_dir, "neg", "top_directors_negative")


def _top_directors_sql(by: str) -> str:
    return with_ctes(FILM_SENTIMENT_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY {by} DESC, review_id) AS INTEGER) AS rank,
  director, {by}, review_id
FROM director_sentiment WHERE {by} IS NOT NULL
ORDER BY {by} DESC, review_id LIMIT {TOP_DIRECTORS_K}""")


TOP_DIRECTORS_POSITIVE_SQL = _top_directors_sql("pos")
TOP_DIRECTORS_NEGATIVE_SQL = _top_directors_sql("neg")


# ---------------------------------------------------------------- leaderboards and trends

def compound_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean compound score per reviewer rating."""
    s = inputs.scored(spark, base_dir, carry=("rating",)).filter(F.col("rating").isNotNull())
    return (s.groupBy("rating")
            .agg(F.count("compound").alias("reviews"), F.avg("compound").alias("avg_compound")))


COMPOUND_BY_RATING_SQL = with_ctes(SCORED_MENTIONS_CTE, """
SELECT r.rating, count(s.compound) AS reviews, avg(s.compound) AS avg_compound
FROM ratings r JOIN scores s USING (review_id) GROUP BY r.rating""")


def film_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per film: review counts by label, mean compound and mean extracted rating.

    The per-film aggregate combines map-side, so a film holding a large share of all
    reviews costs one partial row per task. The film catalogue is joined afterwards, to
    one row per film.
    """
    s = inputs.scored(spark, base_dir, carry=("film_id", "rating")).filter(
        F.col("film_id").isNotNull())
    per_film = s.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("label") == "negative", 1)).alias("negative"),
        F.avg("compound").alias("avg_compound"),
        F.avg("rating").alias("avg_rating"))
    titles = inputs.films(spark, base_dir).select("film_id", "title")
    return (per_film.join(titles, "film_id", "left")
            .select("film_id", "title", "reviews", "positive", "negative", "avg_compound",
                    "avg_rating"))


FILM_LEADERBOARD_SQL = with_ctes(SCORED_MENTIONS_CTE, """
SELECT l.film_id, f.title, count(*) AS reviews,
  count(*) FILTER (WHERE l.label = 'positive') AS positive,
  count(*) FILTER (WHERE l.label = 'negative') AS negative,
  avg(s.compound) AS avg_compound, avg(r.rating) AS avg_rating
FROM latest l JOIN scores s USING (review_id) LEFT JOIN ratings r USING (review_id)
LEFT JOIN films f ON f.film_id = l.film_id
WHERE l.film_id IS NOT NULL
GROUP BY l.film_id, f.title""")


def director_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean scores per extracted director name."""
    s = inputs.scored(spark, base_dir, carry=("director",)).filter(F.col("director").isNotNull())
    return s.groupBy("director").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("pos").alias("avg_pos"), F.avg("neg").alias("avg_neg"),
        F.avg("compound").alias("avg_compound"))


DIRECTOR_LEADERBOARD_SQL = with_ctes(SCORED_MENTIONS_CTE, """
SELECT d.director, count(*) AS reviews, avg(s.pos) AS avg_pos, avg(s.neg) AS avg_neg,
  avg(s.compound) AS avg_compound
FROM directors d JOIN scores s USING (review_id) GROUP BY d.director""")


def monthly_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean compound per UTC posting month and label (late rows in their month)."""
    s = inputs.scored(spark, base_dir, carry=("posted_at",)).filter(
        F.col("posted_at").isNotNull() & F.col("label").isNotNull()
        & F.col("compound").isNotNull())
    month = utc_month("posted_at").alias("month")
    return s.groupBy(month, "label").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.avg("compound").alias("avg_compound"))


MONTHLY_SENTIMENT_TREND_SQL = with_ctes(SCORES_CTE, """
SELECT CAST(date_trunc('month', timezone('UTC', l.posted_at)) AS DATE) AS month, l.label,
  count(*) AS reviews, avg(s.compound) AS avg_compound
FROM latest l JOIN scores s USING (review_id)
WHERE l.posted_at IS NOT NULL AND l.label IS NOT NULL AND s.compound IS NOT NULL
GROUP BY 1, 2""")


def top_mentioned_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten titles named by most reviews, with their mean compound score."""
    s = inputs.scored(spark, base_dir, carry=("title",)).filter(F.col("title").isNotNull())
    per_title = s.groupBy("title").agg(F.count(F.lit(1)).alias("reviews"),
                                       F.avg("compound").alias("avg_compound"))
    top = top_rows(per_title, [F.desc("reviews"), F.asc("title")], TOP_MENTIONED_FILMS_K)
    return top.select("rank", "title", "reviews", "avg_compound")


TOP_MENTIONED_FILMS_SQL = with_ctes(SCORED_MENTIONS_CTE, f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, title) AS INTEGER) AS rank,
  title, reviews, avg_compound
FROM (SELECT t.title, count(*) AS reviews, avg(s.compound) AS avg_compound
      FROM titles t JOIN scores s USING (review_id) GROUP BY t.title)
ORDER BY reviews DESC, title LIMIT {TOP_MENTIONED_FILMS_K}""")


def top_words_per_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent cleaned words of each film's reviews.

    (film_id, word) counts combine map-side, so the film with a tenth of all reviews sends
    one partial count per word and task. The per-film ranking keeps ``rank <= 10``, which
    Spark turns into a per-task group limit before the shuffle on film_id.
    """
    lat = inputs.latest(spark, base_dir, ["film_id", "review"]).filter(
        F.col("film_id").isNotNull())
    clean = with_clean_text(lat.select("review_id", "film_id", "review"),
                            inputs.stopwords(spark, base_dir))
    exploded = (clean.select("film_id", F.explode_outer(F.split("review_clean", " ")).alias("word"))
                .filter(F.col("word").isNotNull() & (F.col("word") != "")))
    freq = exploded.groupBy("film_id", "word").agg(F.count(F.lit(1)).alias("count"))
    return words.top_k_per_group(freq, "film_id", TOP_WORDS_PER_FILM_K)


TOP_WORDS_PER_FILM_SQL = with_ctes(SCORES_CTE, f"""
, fw AS (
  SELECT l.film_id, w.word, count(*) AS count
  FROM latest l JOIN clean c USING (review_id),
       unnest(list_filter(string_split(c.review_clean, ' '), lambda x: x <> '')) AS w(word)
  WHERE l.film_id IS NOT NULL
  GROUP BY 1, 2)
SELECT film_id, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY count DESC, word) AS rank FROM fw)
WHERE rank <= {TOP_WORDS_PER_FILM_K}""")


# ---------------------------------------------------------------- genres and label quality

MAX_BROADCAST_FILMS = 5_000_000


def genre_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews, label counts and mean compound per film genre.

    Reviews are first summed per film (combined map-side, so a very popular film costs
    one partial row per task), then the per-film sums meet the catalogue's genres and are
    summed per genre. A film with several genres counts in each of them.
    """
    s = inputs.scored(spark, base_dir, carry=("film_id",)).filter(F.col("film_id").isNotNull())
    per_film = s.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("label") == "negative", 1)).alias("negative"),
        F.sum("compound").alias("compound_sum"),
        F.count("compound").alias("compound_n"))
    genres = inputs.films(spark, base_dir).select(
        "film_id", F.explode("genres").alias("genre")).filter(F.col("genre").isNotNull())
    if genres.limit(MAX_BROADCAST_FILMS + 1).count() <= MAX_BROADCAST_FILMS:
        genres = F.broadcast(genres)
    return (per_film.join(genres, "film_id")
            .groupBy("genre")
            .agg(F.sum("reviews").alias("reviews"), F.sum("positive").alias("positive"),
                 F.sum("negative").alias("negative"),
                 (F.sum("compound_sum") / F.sum("compound_n")).alias("avg_compound")))


GENRE_SENTIMENT_SQL = with_ctes(SCORES_CTE, """
, fg AS (SELECT film_id, unnest(genres) AS genre FROM films)
SELECT fg.genre, count(*) AS reviews,
  count(*) FILTER (WHERE l.label = 'positive') AS positive,
  count(*) FILTER (WHERE l.label = 'negative') AS negative,
  sum(s.compound) / count(s.compound) AS avg_compound
FROM latest l JOIN scores s USING (review_id) JOIN fg ON fg.film_id = l.film_id
WHERE fg.genre IS NOT NULL
GROUP BY fg.genre""")


def label_lexicon_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled reviews whose lexicon compound has the opposite sign of their label."""
    s = inputs.scores(spark, base_dir)
    contradicts = (((F.col("label") == "positive") & (F.col("compound") < 0))
                   | ((F.col("label") == "negative") & (F.col("compound") > 0)))
    return s.filter(contradicts).select("review_id", "label", "neg", "neu", "pos", "compound")


LABEL_LEXICON_DISAGREEMENT_SQL = with_ctes(SCORES_CTE, """
SELECT review_id, label, neg, neu, pos, compound FROM scores
WHERE (label = 'positive' AND compound < 0) OR (label = 'negative' AND compound > 0)""")


# ---------------------------------------------------------------- sources and arrival delays

def source_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery source: reviews, labelled shares and mean compound of latest versions.

    A source can carry a large share of all reviews; the aggregate combines map-side.
    """
    s = inputs.scored(spark, base_dir, carry=("source",))
    return s.groupBy("source").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("label") == "negative", 1)).alias("negative"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("unlabelled"),
        F.avg("compound").alias("avg_compound"))


SOURCE_SENTIMENT_SQL = with_ctes(SCORES_CTE, """
SELECT l.source, count(*) AS reviews,
  count(*) FILTER (WHERE l.label = 'positive') AS positive,
  count(*) FILTER (WHERE l.label = 'negative') AS negative,
  count(*) FILTER (WHERE l.label IS NULL) AS unlabelled,
  avg(s.compound) AS avg_compound
FROM latest l JOIN scores s USING (review_id) GROUP BY l.source""")

LATE_AFTER_DAYS = 30


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reviews per UTC posting month by arrival delay: same day, within 30 days, later.

    Sizes the window a streaming job must keep open for late rows.
    """
    lat = inputs.latest(spark, base_dir, ["posted_at"]).filter(F.col("posted_at").isNotNull())
    delay = F.datediff(utc_date("ingested_at"), utc_date("posted_at"))
    return (lat.groupBy(utc_month("posted_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(delay <= 0, 1)).alias("same_day"),
                 F.count(F.when((delay > 0) & (delay <= LATE_AFTER_DAYS), 1)).alias("within_30_days"),
                 F.count(F.when(delay > LATE_AFTER_DAYS, 1)).alias("later")))


LATE_ARRIVAL_REPORT_SQL = with_ctes(SCORES_CTE, f"""
, d AS (
  SELECT CAST(date_trunc('month', timezone('UTC', posted_at)) AS DATE) AS month,
    date_diff('day', CAST(timezone('UTC', posted_at) AS DATE),
              CAST(timezone('UTC', ingested_at) AS DATE)) AS delay
  FROM latest WHERE posted_at IS NOT NULL)
SELECT month, count(*) AS reviews,
  count(*) FILTER (WHERE delay <= 0) AS same_day,
  count(*) FILTER (WHERE delay > 0 AND delay <= {LATE_AFTER_DAYS}) AS within_30_days,
  count(*) FILTER (WHERE delay > {LATE_AFTER_DAYS}) AS later
FROM d GROUP BY month""")


# ---------------------------------------------------------------- catalogue and users

def film_catalogue_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews whose extracted director differs from the catalogue director of their film.

    Only reviews that name a director and whose film has one in the catalogue are compared.
    A name that is the start of the other is no mismatch: extraction ends at letters such as
    a capital inside a name.
    The catalogue (one row per film) is broadcast when its size allows.
    """
    lat = inputs.latest(spark, base_dir, ["film_id", "review"])
    named = (mentions.with_mentions(lat.filter(F.col("film_id").isNotNull()), ["director"])
             .filter(F.col("director").isNotNull())
             .select("review_id", "film_id", F.col("director").alias("mentioned_director")))
    catalogue = (inputs.films(spark, base_dir).filter(F.col("director").isNotNull())
                 .select("film_id", F.col("director").alias("catalogue_director")))
    if catalogue.limit(MAX_BROADCAST_FILMS + 1).count() <= MAX_BROADCAST_FILMS:
        catalogue = F.broadcast(catalogue)
    return (named.join(catalogue, "film_id")
            .filter(~F.col("catalogue_director").startswith(F.col("mentioned_director"))
                    & ~F.col("mentioned_director").startswith(F.col("catalogue_director")))
            .select("review_id", "film_id", "mentioned_director", "catalogue_director"))


FILM_CATALOGUE_MISMATCH_SQL = with_ctes(MENTIONS_CTE, """
SELECT d.review_id, l.film_id, d.director AS mentioned_director,
  f.director AS catalogue_director
FROM directors d JOIN latest l USING (review_id) JOIN films f ON f.film_id = l.film_id
WHERE NOT starts_with(f.director, d.director) AND NOT starts_with(d.director, f.director)""")


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: latest reviews, labelled counts, mean compound and posting span.

    Sorted with the most active users first. One user may write a large share of all
    reviews; the per-user aggregate combines map-side.
    """
    s = inputs.scored(spark, base_dir, carry=("user_id", "posted_at")).filter(
        F.col("user_id").isNotNull())
    per_user = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("label") == "negative", 1)).alias("negative"),
        F.avg("compound").alias("avg_compound"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"))
    return per_user.orderBy(F.desc("reviews"), F.asc("user_id"))


USER_ACTIVITY_SQL = with_ctes(SCORES_CTE, """
SELECT l.user_id, count(*) AS reviews,
  count(*) FILTER (WHERE l.label = 'positive') AS positive,
  count(*) FILTER (WHERE l.label = 'negative') AS negative,
  avg(s.compound) AS avg_compound, min(l.posted_at) AS first_posted,
  max(l.posted_at) AS last_posted
FROM latest l JOIN scores s USING (review_id)
WHERE l.user_id IS NOT NULL GROUP BY l.user_id ORDER BY 2 DESC, 1""")


# ---------------------------------------------------------------- trends and lengths per film

def genre_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean compound per film genre and UTC posting month.

    Sums are taken per (film, month) first, so a very popular film adds one row per month
    before the per-film sums meet the catalogue's genres.
    """
    s = inputs.scored(spark, base_dir, carry=("film_id", "posted_at")).filter(
        F.col("film_id").isNotNull() & F.col("posted_at").isNotNull())
    per_film = s.groupBy("film_id", utc_month("posted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("compound").alias("compound_sum"), F.count("compound").alias("compound_n"))
    genres = inputs.films(spark, base_dir).select(
        "film_id", F.explode("genres").alias("genre")).filter(F.col("genre").isNotNull())
    if genres.limit(MAX_BROADCAST_FILMS + 1).count() <= MAX_BROADCAST_FILMS:
        genres = F.broadcast(genres)
    return (per_film.join(genres, "film_id")
            .groupBy("genre", "month")
            .agg(F.sum("reviews").alias("reviews"),
                 (F.sum("compound_sum") / F.sum("compound_n")).alias("avg_compound")))


GENRE_TREND_SQL = with_ctes(SCORES_CTE, """
, fg AS (SELECT film_id, unnest(genres) AS genre FROM films)
SELECT fg.genre, CAST(date_trunc('month', timezone('UTC', l.posted_at)) AS DATE) AS month,
  count(*) AS reviews, sum(s.compound) / count(s.compound) AS avg_compound
FROM latest l JOIN scores s USING (review_id) JOIN fg ON fg.film_id = l.film_id
WHERE fg.genre IS NOT NULL AND l.posted_at IS NOT NULL
GROUP BY 1, 2""")

FILM_QUANTILE_ACCURACY = 10_000


def film_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of words per cleaned review, per film.

    percentile_approx keeps a bounded sketch per film, so the film with a large share of
    the reviews needs no more memory than the others.
    """
    lat = inputs.latest(spark, base_dir, ["film_id", "review"]).filter(
        F.col("film_id").isNotNull())
    clean = with_clean_text(lat.select("review_id", "film_id", "review"),
                            inputs.stopwords(spark, base_dir))
    words_per = F.size(F.split("review_clean", " "))
    q = F.percentile_approx(words_per, [0.5, 0.9], FILM_QUANTILE_ACCURACY)
    return (clean.filter(F.col("review_clean").isNotNull())
            .groupBy("film_id").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
            .select("film_id", "reviews", F.col("q")[0].cast("int").alias("q50"),
                    F.col("q")[1].cast("int").alias("q90")))


# ---------------------------------------------------------------- label quality and directors

# Ratings at or above this agree with a positive label, at or below the next with a negative.
POSITIVE_RATING_FROM = 6
NEGATIVE_RATING_UPTO = 4


def rating_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: labelled reviews with a clear rating, and the share agreeing with the label.

    A rating of 6 or more agrees with 'positive', 4 or less with 'negative'; 5 is left out.
    """
    s = inputs.latest(spark, base_dir, ["review", "source"])
    rated = (mentions.with_mentions(s, ["rating"])
             .filter(F.col("label").isNotNull() & F.col("rating").isNotNull()
                     & (F.col("rating") != 5)))
    agrees = (((F.col("label") == "positive") & (F.col("rating") >= POSITIVE_RATING_FROM))
              | ((F.col("label") == "negative") & (F.col("rating") <= NEGATIVE_RATING_UPTO)))
    return (rated.groupBy("source")
            .agg(F.count(F.lit(1)).alias("rated_reviews"),
                 F.count(F.when(agrees, 1)).alias("agreeing"))
            .withColumn("agreement", F.col("agreeing") / F.col("rated_reviews")))


RATING_LABEL_AGREEMENT_SQL = with_ctes(MENTIONS_CTE, f"""
SELECT l.source, count(*) AS rated_reviews,
  count(*) FILTER (WHERE (r.label = 'positive' AND r.rating >= {POSITIVE_RATING_FROM})
                      OR (r.label = 'negative' AND r.rating <= {NEGATIVE_RATING_UPTO})) AS agreeing,
  count(*) FILTER (WHERE (r.label = 'positive' AND r.rating >= {POSITIVE_RATING_FROM})
                      OR (r.label = 'negative' AND r.rating <= {NEGATIVE_RATING_UPTO}))
    / count(*) AS agreement
FROM ratings r JOIN latest l USING (review_id)
WHERE r.label IS NOT NULL AND r.rating <> 5
GROUP BY l.source""")


def director_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean compound per extracted director name and UTC posting year."""
    s = inputs.scored(spark, base_dir, carry=("director", "posted_at")).filter(
        F.col("director").isNotNull() & F.col("posted_at").isNotNull())
    return (s.groupBy("director", F.year(utc_date("posted_at")).alias("year"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("compound").alias("avg_compound")))


DIRECTOR_TREND_SQL = with_ctes(SCORED_MENTIONS_CTE, """
SELECT d.director, CAST(year(timezone('UTC', l.posted_at)) AS INTEGER) AS year,
  count(*) AS reviews, avg(s.compound) AS avg_compound
FROM directors d JOIN latest l USING (review_id) JOIN scores s USING (review_id)
WHERE l.posted_at IS NOT NULL
GROUP BY 1, 2""")


# ---------------------------------------------------------------- feed monitoring

DELIVERY_ORDER = ["ingested_at", "review", "sentiment", "film_id", "user_id", "posted_at",
                  "source"]


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and UTC ingestion day: deliveries, exact repeats and re-sent versions.

    Identical rows collapse map-side into one row with its number of copies (all but one
    are exact repeats). A review's first version is the least of its distinct rows in
    ingestion order, found with an aggregate rather than a window, so a review delivered
    very many times does not put all its rows into one task; every other distinct version
    counts as re-sent.
    """
    raw = inputs.raw_reviews(spark, base_dir)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    first = distinct_rows.groupBy("review_id").agg(
        F.min(F.struct(*DELIVERY_ORDER)).alias("first"))
    versions = distinct_rows.join(first, "review_id").withColumn(
        "is_first", F.struct(*DELIVERY_ORDER).eqNullSafe(F.col("first")))
    return (versions.groupBy("source", utc_date("ingested_at").alias("day"))
            .agg(F.sum("copies").alias("deliveries"),
                 F.sum(F.col("copies") - 1).alias("exact_repeats"),
                 F.count(F.when(~F.col("is_first"), 1)).alias("resent_versions")))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH d AS (
  SELECT review_id, film_id, user_id, review, sentiment, posted_at, ingested_at, source,
    count(*) AS copies
  FROM movie_reviews
  GROUP BY review_id, film_id, user_id, review, sentiment, posted_at, ingested_at, source),
v AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at, review NULLS FIRST,
    sentiment NULLS FIRST, film_id NULLS FIRST, user_id NULLS FIRST, posted_at NULLS FIRST,
    source) AS rn
  FROM d)
SELECT source, CAST(timezone('UTC', ingested_at) AS DATE) AS day,
  CAST(sum(copies) AS BIGINT) AS deliveries, CAST(sum(copies - 1) AS BIGINT) AS exact_repeats,
  count(*) FILTER (WHERE rn > 1) AS resent_versions
FROM v GROUP BY 1, 2"""
