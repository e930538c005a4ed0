"""Full-text search over post content.

Content and queries are folded (lower case, accents removed, đ as d, ß as ss)
and split into tokens: maximal runs of letters, digits and underscore, numbered
from 0.  A token is an indexed *term* when it has 3 to 84 characters and is not a
stopword; positions are counted over all tokens before any are dropped.  There is
no stemming.  Comments are not indexed.

Query words are folded by the same Spark expression as the content (on a
parameter-sized frame), so both sides always agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.text import STOPWORDS, is_term, tokens

DEFAULT_TERMS = ("Trigger", "Transaction")
DEFAULT_SEARCHES = ("Trigger Transaction", "DATABASE backup", "spark cluster spark", "the of")
DEFAULT_ALL_OF = ("quer*",)
DEFAULT_ANY_OF = ("index",)
DEFAULT_NONE_OF = ("backup", "spark cluster")


def build_term_index(posts: DataFrame) -> DataFrame:
    """(term, post_id, positions) for every post and term; positions ascending.

    A narrow tokenizing scan, then one shuffle keyed on (term, post_id); the
    position lists are bounded by the length of one post.
    """
    exploded = posts.where(F.col("content").isNotNull()).select(
        "post_id", F.posexplode(tokens("content")).alias("pos", "term"))
    return (exploded.where(is_term(F.col("term")))
                    .groupBy("term", "post_id")
                    .agg(F.sort_array(F.collect_list("pos")).alias("positions")))


def by_term(index: DataFrame) -> DataFrame:
    """The index in the order in which it is stored, so that a search reads only the files and row groups of its terms."""
    return index.repartitionByRange("term").sortWithinPartitions("term", "post_id")


def term_changes(before: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Terms in new or gone posts: how many posts holding them came and went, and how many hold them now.

    ``before`` is the term index so far, ``added`` the entries of new posts and ``removed`` the ids of gone ones.  The
    index is read once: what a term has now follows from what it had, what came and what went.
    """
    gone = removed.select("post_id").distinct().withColumn("_went", F.lit(1))
    none = F.lit(0)
    entries = (before.join(gone, "post_id", "left").select("term", F.lit(1).alias("_had"), none.alias("_came"), F.coalesce("_went", none).alias("_went"))
               .union(added.select("term", none, F.lit(1), none)))
    return (entries.groupBy("term").agg(F.sum("_came").alias("posts_added"), F.sum("_went").alias("posts_removed"),
                                        F.sum(F.col("_had") + F.col("_came") - F.col("_went")).alias("posts"))
            .where("posts_added > 0 OR posts_removed > 0"))


def trending_terms(posts: DataFrame, k: int = 20) -> DataFrame:
    """Per week, the ``k`` terms whose share of the week's posts rose most over the week before.

    A post counts once for each of its terms.  Weeks without posts in the week before are left out; ties go to the term
    that sorts first.
    """
    dated = posts.where(F.col("created_at").isNotNull()).select(F.trunc("created_at", "week").alias("week"), "content")
    weeks = dated.groupBy("week").agg(F.count(F.lit(1)).alias("all"))
    weeks = weeks.join(weeks.select(F.date_add("week", 7).alias("week"), F.col("all").alias("all_before")), "week")
    held = (dated.select("week", F.explode(F.array_distinct(tokens("content"))).alias("term")).where(is_term(F.col("term")))
            .groupBy("week", "term").agg(F.count(F.lit(1)).alias("posts")))
    before = held.select(F.date_add("week", 7).alias("week"), "term", F.col("posts").alias("posts_before"))
    # Shares are compared as whole numbers over the product of both weeks' posts, so equal rises are equal.
    rise = F.col("posts") * F.col("all_before") - F.col("posts_before") * F.col("all")
    rising = (held.join(before, ["week", "term"], "left").withColumn("posts_before", F.coalesce("posts_before", F.lit(0).cast("long")))
              .join(weeks, "week").withColumn("_rise", rise).where("_rise > 0"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.col("_rise").desc(), "term"))
    return rising.withColumn("position", place).where(F.col("position") <= k).select(
        "week", "position", "term", "posts", "posts_before", (F.col("_rise") / (F.col("all") * F.col("all_before"))).alias("rise"))


def query_tokens(spark: SparkSession, items: Sequence[str]) -> list[list[tuple[str, bool]]]:
    """The tokens of each query item in order, folded by the content's own expressions, and whether each is a term.

    Items are parameters, so this touches a handful of rows.
    """
    if not items:
        return []
    df = spark.createDataFrame(list(enumerate(items)), "i int, item string")
    token = lambda t: F.struct(t.alias("token"), is_term(t).alias("term"))
    got = df.select("i", F.transform(tokens("item"), token).alias("tokens")).orderBy("i").collect()
    return [[(t["token"], t["term"]) for t in r["tokens"]] for r in got]


def search_posts(posts: DataFrame, terms=DEFAULT_TERMS, index: DataFrame | None = None) -> DataFrame:
    """Posts holding any of ``terms`` as a whole token; no score, no order.

    With an ``index`` (from :func:`build_term_index`) the matching posts come from
    the postings of the query terms; otherwise each post is tokenized in a narrow
    scan and tested with ``arrays_overlap``.
    """
    spark = posts.sparkSession
    words = sorted({token for item in query_tokens(spark, terms) for token, term in item if term})
    if not words:
        return posts.select("post_id", "content").limit(0)
    if index is not None:
        hits = index.where(F.col("term").isin(words)).select("post_id").distinct()
        return posts.join(hits, "post_id", "left_semi").select("post_id", "content")
    wanted = F.array(*[F.lit(w) for w in words])
    return (posts.where(F.col("content").isNotNull())
                 .where(F.arrays_overlap(tokens("content"), wanted))
                 .select("post_id", "content"))


def _compile(spark: SparkSession, items: Sequence[str]) -> list[Callable[[Column], Column]]:
    """A test on a post's tokens for each usable item."""
    def phrase(words: list[str]) -> Callable[[Column], Column]:
        # Tokens hold no spaces, so words in a row are a part of the joined tokens.
        return lambda toks: F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" ")).contains(f" {' '.join(words)} ")

    def prefix(start: str) -> Callable[[Column], Column]:
        return lambda toks: F.exists(toks, lambda t: t.startswith(start) & is_term(t))

    def word(term: str) -> Callable[[Column], Column]:
        return lambda toks: F.array_contains(toks, term)

    tests = []
    for item, found in zip(items, query_tokens(spark, items)):
        words = [token for token, _ in found]
        if len(words) == 1 and item.rstrip().endswith("*"):
            tests.append(prefix(words[0]))
        elif any(term for _, term in found):
            tests.append(phrase(words) if len(words) > 1 else word(words[0]))
    return tests


def search_posts_boolean(posts: DataFrame, all_of: Sequence[str] = DEFAULT_ALL_OF, any_of: Sequence[str] = DEFAULT_ANY_OF,
                         none_of: Sequence[str] = DEFAULT_NONE_OF) -> DataFrame:
    """Posts matching every ``all_of`` item and no ``none_of`` item; when no ``all_of``
    item is left, at least one ``any_of`` item.

    Several words are a phrase and match where all of them, stopwords included, stand in a
    row.  One word matches an equal term, and ``word*`` any term that starts with it.  Items
    without a term, other than ``word*``, are dropped.  The test is one narrow filter over
    each post's tokens.
    """
    spark = posts.sparkSession
    required, optional, excluded = (_compile(spark, items) for items in (all_of, any_of, none_of))
    if not required and not optional:
        return posts.select("post_id", "content").limit(0)

    def matches(toks: Column) -> Column:
        wanted = (reduce(and_, [test(toks) for test in required]) if required
                  else reduce(or_, [test(toks) for test in optional]))
        return reduce(and_, [~test(toks) for test in excluded], wanted)

    # The lambda binds the token array once per post; a plain column would be
    # inlined into every item's test and re-tokenize the text each time.
    hit = F.element_at(F.transform(F.array(tokens("content")), matches), 1)
    return (posts.where(F.col("content").isNotNull())
            .where(hit)
            .select("post_id", "content"))


def update_term_index(index: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``index`` without the postings of ``removed`` posts and with those of ``added`` ones.

    Posts are never edited in place, so only the text of added posts is read.
    """
    kept = index.join(removed.select("post_id"), "post_id", "left_anti").select(*index.columns)
    return kept.unionByName(build_term_index(added))


def search_index(index: DataFrame, searches: Sequence[str]) -> DataFrame:
    """Answer many searches from a term index: ``search``, ``post_id``, ``matched_terms`` and ``hits``.

    ``matched_terms`` counts the terms of the search that the post holds, ``hits`` their
    occurrences.  Texts are never read; a search without terms finds nothing.
    """
    spark, searches = index.sparkSession, list(dict.fromkeys(searches))
    terms = [(s, term) for s, found in zip(searches, query_tokens(spark, searches)) for term in sorted({t for t, is_one in found if is_one})]
    asked = spark.createDataFrame(terms, "search string, term string")
    # The index is stored by term, so naming the terms leaves most of its files unread.
    found = index.where(F.col("term").isin(sorted({term for _, term in terms}))).join(F.broadcast(asked), "term")
    return found.groupBy("search", "post_id").agg(
        F.count(F.lit(1)).alias("matched_terms"), F.sum(F.size("positions").cast("long")).alias("hits"))


# Reference SQL (DuckDB): the same folding, tokens and term rules spelled out.
_DUCK_FOLD = "replace(strip_accents(lower({x})), 'ß', 'ss')"
_DUCK_STOPWORDS = ", ".join(f"'{w}'" for w in STOPWORDS)

TERM_INDEX_SQL = f"""
WITH t AS (
  SELECT post_id, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos
  FROM (SELECT post_id,
               regexp_extract_all(replace({_DUCK_FOLD.format(x='content')}, 'đ', 'd'), '[\\p{{L}}\\p{{N}}_]+') AS toks
        FROM posts WHERE content IS NOT NULL))
SELECT term, post_id, list_sort(list(CAST(pos AS INTEGER))) AS positions
FROM t
WHERE length(term) BETWEEN 3 AND 84 AND term NOT IN ({_DUCK_STOPWORDS})
GROUP BY term, post_id
"""

MATCHING_POSTS_SQL = f"""
SELECT post_id, content FROM posts
WHERE list_has_any(
  regexp_extract_all(replace({_DUCK_FOLD.format(x='content')}, 'đ', 'd'), '[\\p{{L}}\\p{{N}}_]+'),
  ['trigger', 'transaction'])
"""
