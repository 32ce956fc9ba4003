"""Posts about songs: the keyword-and-window join, the newest-posts cap and text cleaning.

Finding the posts of a song is a substring search (every token of the title and the
credit must occur in the post, case ignored) restricted to the fourteen days before
the song's chart week. Comparing every song with every post is out of the question
at scale, so the search is turned into an equi-join:

* Posts are dealt by the four weeks in which they were made, and songs to those that their windows
  touch. Weeks with many posts are split into parts, each of which meets all of their songs.
* A song token holds no white space, so a post contains it exactly when one of the post's words
  does. Posts share most of their words, so each task looks for tokens once in a distinct word.
* Each song is looked up by the token that the fewest posts of the part hold; its other tokens
  and its exact window are then checked on these posts only.
* The posts' words can be kept as an index, partitioned by day, so that a week's search reads
  only the fourteen days before it (``chartcast.sources.post_index``). The same steps then run
  as joins of these words with the songs' tokens.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcast.functions import reference_sql as R
from chartcast.functions.text import clean_post, remove_subject, subject_tokens, substrings_of_length
from chartcast.operators.charts import SONG_FEATURES_BASE_CTE
from chartcast.operators.common import first_per_group, top_n_per_group
from chartcast.session import stored
from chartcast.sources.ingest import INGEST_TWEETS_SQL

LOOKBACK_DAYS = 14
GRAM = 3
# Characters of a song token by which it is looked up in words.
HEAD = 4
# Posts made within so many days are compared with their songs together, but no more than about so many at once.
STRETCH_DAYS = 28
POSTS_AT_ONCE = 100_000


def token_grams(token: Column, n: int = GRAM) -> Column:
    """Character n-grams of one token, or the token itself when shorter than ``n``."""
    length = F.length(token)
    return F.when(length < n, F.array(token)).otherwise(
        F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(token, i, n))
    )


def text_grams(text: Column, n: int = GRAM) -> Column:
    """Distinct substrings of length 1..n of a lower-cased text that hold no white space."""
    lowered = F.lower(text)
    grams = F.flatten(F.array(*[substrings_of_length(lowered, size) for size in range(1, n + 1)]))
    return F.array_distinct(F.filter(grams, lambda g: (F.length(g) > 0) & ~g.rlike(r"(?U)\s")))


def song_subjects(songs: DataFrame) -> DataFrame:
    """One (song, performer) per song_id with its search tokens and chart week."""
    one = first_per_group(songs, ["song_id"], [F.asc("song"), F.asc("performer"), F.asc("week")])
    return one.select(
        "song_id", "song", "performer", "week", subject_tokens(F.col("song"), F.col("performer")).alias("tokens")
    )


def post_words(posts: DataFrame) -> DataFrame:
    """``(day, word, tweet_id)``: the distinct lower-cased words of every post, under the day that it was made."""
    words = F.array_distinct(F.split(F.lower("text"), r"(?U)\s+"))
    return posts.select(F.to_date("created_at").alias("day"), F.explode(words).alias("word"), "tweet_id").filter("word != ''")


def tokens_in_words(words: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every ``token`` that each distinct ``word`` contains, beside the other columns of ``words``."""
    headed = tokens.withColumn("head", F.substring("token", 1, HEAD))
    # Spaces at the end give every character of the word a whole piece; shorter tokens equal a piece's start.
    pieces = substrings_of_length(F.concat("word", F.lit(" " * (HEAD - 1))), HEAD)
    heads = F.flatten(F.transform(pieces, lambda piece: F.array(*[F.substring(piece, 1, size) for size in range(1, HEAD + 1)])))
    # Starts of tokens are short and so few that every task can hold them.
    starts = F.broadcast(headed.select("head").distinct())
    listed = words.withColumn("head", F.explode_outer(F.array_distinct(heads))).join(starts, "head", "left_semi")
    return listed.join(headed, "head").filter(F.contains("word", "token")).drop("head")


def posts_by_key(listed: DataFrame, held: DataFrame, windows: DataFrame) -> DataFrame:
    """``(tweet_id, day, token, period)``: posts whose words contain a key, in periods when a song with that key is searched for.

    Short names lie in many words, so without the periods most posts would be listed under
    keys of songs that were on the charts in other years.
    """
    sought = windows.groupBy("token").agg(F.collect_set("period").alias("periods"))
    key_words = stored(held.join(sought, "token").select("word", "token", "periods"))
    # Most words hold no key. Without their periods, the others are few enough to be sent to every task for long.
    keyed = listed.join(stored(key_words.select("word").distinct()), "word", "left_semi")
    found = keyed.join(key_words, "word").filter(F.array_contains("periods", F.col("period")))
    return found.select("tweet_id", "day", "token", "period")


def tokens_by_word(words: list[str], tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The places in both lists of each word and token that it contains, in the order of the words."""
    number, sizes = {token: k for k, token in enumerate(tokens)}, defaultdict(set)
    short = [token for token in tokens if len(token) < GRAM]
    for token in tokens:
        sizes[token[:GRAM]].add(len(token))
    held = []
    for k, word in enumerate(words):
        found = {token for token in short if token in word}
        for at in range(len(word) - GRAM + 1):
            for size in sizes.get(word[at:at + GRAM], ()):
                if (piece := word[at:at + size]) in number:
                    found.add(piece)
        held += [(k, number[token]) for token in found]
    pairs = np.array(held, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def members(groups: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows in rising order of their ``groups``: the place in ``chosen`` and the row of every member of a chosen group."""
    start = np.searchsorted(groups, chosen)
    count = np.searchsorted(groups, chosen, "right") - start
    row = np.arange(count.sum()) + np.repeat(start - (count.cumsum() - count), count)
    return np.repeat(np.arange(len(chosen)), count), row


def named_songs(posts: pa.Table, songs: pa.Table) -> pa.Table:
    """Every post beside each song whose tokens it all contains, if it was made in the song's window."""
    split = pc.split_pattern(pc.coalesce(posts["lowered"], pc.ascii_lower(posts["text"])), " ").combine_chunks()
    words, listed = pc.list_flatten(split).dictionary_encode(), songs["tokens"].combine_chunks()
    tokens, owner = pc.list_flatten(listed).dictionary_encode(), pc.list_parent_indices(listed).to_numpy()
    n, token = len(tokens.dictionary), tokens.indices.to_numpy()

    # All that the posts contain, as one number for each post and token.
    holder, held = tokens_by_word(words.dictionary.to_pylist(), tokens.dictionary.to_pylist())
    place, row = members(holder, words.indices.to_numpy())
    contents = np.sort(pc.list_parent_indices(split).to_numpy()[place] * n + held[row])
    contents = contents[np.diff(contents, prepend=-1) > 0]
    frequency = np.bincount(contents % n, minlength=n)

    # Songs are looked up by their rarest token; then all of their tokens are.
    rarest = np.lexsort((frequency[token], owner))[np.searchsorted(owner, np.arange(len(songs)))]
    by_key = np.argsort(token[rarest], kind="stable")
    place, row = members(token[rarest][by_key], contents % n)
    post, song = contents[place] // n, by_key[row]
    day = posts["day"].to_numpy()[post]
    timely = (songs["first"].to_numpy()[song] <= day) & (day <= songs["last"].to_numpy()[song])
    post, song = post[timely], song[timely]
    place, row = members(owner, song)
    sought = post[place] * n + token[row]
    missing = place[contents[np.minimum(np.searchsorted(contents, sought), len(contents) - 1)] != sought] if len(sought) else place
    post, song = np.delete(post, missing), np.delete(song, missing)
    return posts.select(["tweet_id", "created_at", "text"]).take(pa.array(post)).append_column("song_id", songs["song_id"].take(pa.array(song)))


def posts_naming(subjects: DataFrame, posts: DataFrame, days: int) -> DataFrame:
    """``(tweet_id, created_at, text, song_id)``: the posts that name each subject within ``days`` before its week."""
    stretch = lambda day: F.floor(F.unix_date(day) / STRETCH_DAYS)
    day, first, last = F.to_date("created_at"), F.date_sub("week", days), F.date_sub("week", 1)
    # Only other alphabets may be lower-cased differently outside Spark.
    lowered = F.when(F.octet_length("text") != F.length("text"), F.lower("text"))
    made = posts.filter("text is not null").select(
        "tweet_id", "created_at", "text", lowered.alias("lowered"), F.unix_date(day).alias("day"), stretch(day).alias("made_in")
    )
    parts = stored(made.groupBy("made_in").agg(F.ceil(F.count("*") / POSTS_AT_ONCE).alias("parts")))
    dealt = made.join(F.broadcast(parts), "made_in").withColumn("part", F.pmod(F.xxhash64("tweet_id"), "parts")).drop("parts")
    sought = subjects.select(
        "song_id", "tokens", F.unix_date(first).alias("first"), F.unix_date(last).alias("last"),
        F.explode(F.sequence(stretch(first), stretch(last))).alias("made_in"),
    )
    sought = sought.join(F.broadcast(parts), "made_in").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    schema = posts.select("tweet_id", "created_at", "text").schema.add(subjects.schema["song_id"])
    return dealt.groupBy("made_in", "part").cogroup(sought.groupBy("made_in", "part")).applyInArrow(named_songs, schema)


def indexed_posts_naming(subjects: DataFrame, posts: DataFrame, days: int, listed: DataFrame) -> DataFrame:
    """The rows of ``posts_naming``, found in ``listed``, the ``post_words`` of the posts."""
    vocabulary = listed.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    held = stored(tokens_in_words(vocabulary, subjects.select(F.explode("tokens").alias("token")).distinct()))

    # The key of a title and credit: its token in the fewest posts.
    frequency = held.groupBy("token").agg(F.sum("n").alias("df"))
    named = subjects.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(frequency, "token", "left")
    keys = stored(named.groupBy("tokens").agg(F.min(F.struct(F.coalesce("df", F.lit(0)), "token"))["token"].alias("token")))

    # A window touches two periods of its own length.
    period = lambda day: F.floor(F.unix_date(day) / days)
    first, last = F.date_sub("week", days), F.date_sub("week", 1)
    windows = stored(subjects.join(keys, "tokens").withColumn("period", F.explode(F.sequence(period(first), period(last)))))

    found = posts_by_key(listed.withColumn("period", period(F.col("day"))), held, windows)
    candidates = found.join(windows, ["token", "period"]).filter(F.col("day").between(first, last))
    return candidates.select("song_id", "week", "tokens", "tweet_id").join(posts.select("tweet_id", "created_at", "text"), "tweet_id").filter(
        (F.col("created_at") >= first.cast("timestamp_ntz"))
        & (F.col("created_at") < F.col("week").cast("timestamp_ntz"))
        & F.forall("tokens", lambda t: F.contains(F.lower(F.col("text")), t))
    )


def tweets_for_songs(songs: DataFrame, posts: DataFrame, days: int = LOOKBACK_DAYS, index: DataFrame | None = None) -> DataFrame:
    """Distinct (song_id, tweet_id) pairs of posts naming the song within ``days`` before its week.

    Different songs that share a song_id are each searched for. ``index`` holds the stored
    ``post_words`` of the posts, where there are any.
    """
    subjects = stored(songs.select(
        "song_id", "week", subject_tokens(F.col("song"), F.col("performer")).alias("tokens")
    ).filter(F.col("week").isNotNull() & (F.size("tokens") > 0)).distinct())

    # Posts outside every song's window are left out before they are moved or their words are read.
    span = subjects.agg(F.date_sub(F.min("week"), days).alias("first"), F.max("week").alias("last")).first()
    searched = lambda day: (day >= F.lit(span["first"])) & (day < F.lit(span["last"]))
    posts = posts.filter(searched(F.to_date("created_at")))
    if index is None:
        found = posts_naming(subjects, posts, days)
    else:
        found = indexed_posts_naming(subjects, posts, days, index.filter(searched(F.col("day"))))
    return found.select("song_id", "tweet_id", "created_at", "text").dropDuplicates(["song_id", "tweet_id"])


def search_load(songs: DataFrame, posts: DataFrame, days: int = LOOKBACK_DAYS, n: int = GRAM) -> DataFrame:
    """Per day and gram, the songs searched and the posts made that day that hold it, and their pairs.

    Both sides are counted before they meet, so a gram that everyone uses costs no more than a rare one.
    """
    grams = F.array_distinct(F.flatten(F.transform(subject_tokens(F.col("song"), F.col("performer")), lambda t: token_grams(t, n))))
    by_week = songs.select("week", F.explode(grams).alias("gram")).groupBy("week", "gram").count()
    window = F.sequence(F.date_sub("week", days), F.date_sub("week", 1))
    searched = by_week.select(F.explode(window).alias("day"), "gram", "count").groupBy("day", "gram").agg(F.sum("count").alias("n_songs"))
    posted = (
        posts.select(F.to_date("created_at").alias("day"), F.explode(text_grams(F.col("text"), n)).alias("gram"))
        .groupBy("day", "gram").agg(F.count("*").alias("n_posts"))
    )
    return searched.join(posted, ["day", "gram"]).withColumn("n_pairs", F.col("n_songs") * F.col("n_posts"))


def cap_tweets(pairs: DataFrame, n: int = 100) -> DataFrame:
    """Keep the ``n`` newest posts per song (ties by larger tweet id), ranked from 1."""
    capped = top_n_per_group(pairs, ["song_id"], [F.desc("created_at"), F.desc("tweet_id")], n)
    return capped.withColumn("rank", F.col("rank").cast("int"))


def clean_tweets(posts: DataFrame) -> DataFrame:
    return posts.select("tweet_id", clean_post(F.col("text")).alias("clean"))


def subject_removed(capped: DataFrame, cleaned: DataFrame, subjects: DataFrame) -> DataFrame:
    """Capped posts with the song's title and performer removed; empty results dropped."""
    joined = capped.select("song_id", "tweet_id", "created_at").join(cleaned, "tweet_id").join(
        subjects.select("song_id", "song", "performer"), "song_id"
    )
    rest = remove_subject(F.col("clean"), F.col("song"), F.col("performer"))
    return joined.select("song_id", "tweet_id", "created_at", "clean", rest.alias("rest")).filter(
        F.length("rest") > 0
    )


def lookback_windows(base: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    since = F.date_sub("week", days)
    return base.select(
        "song_id",
        "song",
        since.alias("since"),
        F.col("week").alias("until"),
        F.date_format(since, "yyyy-MM-dd").alias("since_text"),
        F.date_format("week", "yyyy-MM-dd").alias("until_text"),
    )


# --- reference SQL (DuckDB): a full comparison of every song with every post in its window ---

POST_PAIRS_CTE = f"""{SONG_FEATURES_BASE_CTE},
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song, performer, week) AS rn
        FROM base) WHERE rn = 1),
subj AS (SELECT DISTINCT song_id, week, list_distinct(list_filter(regexp_split_to_array(
           lower(song || ' ' || performer), '{R.WS}+'), lambda t: t <> '')) AS toks FROM base),
posts AS ({INGEST_TWEETS_SQL}),
pairs AS (SELECT DISTINCT s.song_id, one.song, one.performer, p.tweet_id, p.created_at, p.text
          FROM subj s JOIN one USING (song_id) JOIN posts p ON p.created_at >= s.week - INTERVAL 14 DAY AND p.created_at < s.week
          WHERE len(s.toks) > 0 AND list_bool_and(list_transform(s.toks, lambda t: contains(lower(p.text), t)))),
capped AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY song_id
           ORDER BY created_at DESC, tweet_id DESC) AS INTEGER) AS rank FROM pairs) WHERE rank <= 100)"""

TWEETS_FOR_SONGS_SQL = f"WITH {POST_PAIRS_CTE} SELECT song_id, tweet_id, created_at, text FROM pairs"

CAP_TWEETS_SQL = f"WITH {POST_PAIRS_CTE} SELECT song_id, tweet_id, created_at, text, rank FROM capped"

CLEAN_TWEETS_SQL = f"SELECT tweet_id, {R.clean_post('text')} AS clean FROM ({INGEST_TWEETS_SQL})"

_REST = R.strip_ws("replace(replace(replace(c.clean, lower(k.song), ''), lower(k.performer), ''), '-', '')")

REMOVE_SUBJECT_SQL = f"""
WITH {POST_PAIRS_CTE},
c AS (SELECT tweet_id, {R.clean_post('text')} AS clean FROM posts)
SELECT song_id, tweet_id, rest FROM (
  SELECT k.song_id, k.tweet_id, {_REST} AS rest FROM capped k JOIN c ON k.tweet_id = c.tweet_id)
WHERE length(rest) > 0
"""

LOOKBACK_WINDOWS_SQL = f"""
WITH {SONG_FEATURES_BASE_CTE}
SELECT song_id, song, CAST(week - INTERVAL 14 DAY AS DATE) AS since, week AS until,
       strftime(week - INTERVAL 14 DAY, '%Y-%m-%d') AS since_text, strftime(week, '%Y-%m-%d') AS until_text
FROM base
"""
